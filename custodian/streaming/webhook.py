"""Posting notifications to a webhook, each of them once.

A task may be repeated after its executor is lost, and a micro-batch after a stop.
Posts cannot be taken back, so every task keeps a journal in the shared output
folder: a line before each post and a line with the receiver's answer after it.  Who
repeats the work reads the journal first and offers only what it does not name.  A
post without a recorded answer is not offered again either; it counts as failed.

A notification always falls to the same one of ``SHARES`` tasks, so its line is always
found in the same file.  Speculative execution must be off, or two copies of a task
may post at the same time.
"""

from __future__ import annotations

import logging
import sys
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

# Ship this module's code with the job so Python workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Tasks, and thereby connections, that post at the same time.
SHARES = 64

OFFERED, SENT, FAILED = "offered", "sent", "failed"


def webhook_sender(url: str, timeout: float = 10.0) -> Callable[[str], bool]:
    """A sender that POSTs a JSON payload to ``url``; True when the receiver accepts it."""

    def send(payload: str) -> bool:
        request = urllib.request.Request(url, payload.encode("utf-8"), {"Content-Type": "application/json"}, method="POST")
        with urllib.request.urlopen(request, timeout=timeout) as answer:
            return 200 <= answer.status < 300

    return send


def size_limited_receiver(most_bytes: int = 1024) -> Callable[[str], bool]:
    """A stand-in for a webhook, for trial runs without network: it accepts bodies up to ``most_bytes``."""
    return lambda payload: len(payload.encode("utf-8")) <= most_bytes


class Journal:
    """What one task has offered and how the receiver answered."""

    def __init__(self, uri: str) -> None:
        files, path = FileSystem.from_uri(uri)
        files.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.known: dict[tuple[str, int], str] = {}
        if files.get_file_info(path).type != FileType.NotFound:
            with files.open_input_stream(path) as f:
                for line in f.read().decode("utf-8").split("\n"):
                    self._learn(line.split(" "))
        self.file = files.open_append_stream(path)
        # Ends a line that a lost task may have left unfinished.
        self.file.write(b"\n")

    def _learn(self, words: list[str]) -> None:
        if len(words) == 3 and words[2] in (OFFERED, SENT, FAILED):
            self.known[words[0], int(words[1])] = words[2]

    def _note(self, ledger: str, seq: int, state: str) -> None:
        self.file.write(f"{ledger} {seq} {state}\n".encode())
        self.file.flush()

    def post(self, ledger: str, seq: int, payload: str, sender: Callable[[str], bool]) -> str:
        """Offer a notification unless that was done before; 'sent' or 'failed'."""
        state = self.known.get((ledger, seq))
        if state is None:
            self._note(ledger, seq, OFFERED)
            try:
                state = SENT if sender(payload) else FAILED
            except Exception as problem:
                logging.warning("Posting %s %s: %s", ledger, seq, problem)
                state = FAILED
            self._note(ledger, seq, state)
            if state == FAILED:
                logging.warning("The receiver did not take notification %s %s", ledger, seq)
        return SENT if state == SENT else FAILED


def post_once(notes: DataFrame, sender: Callable[[str], bool], journal: str) -> DataFrame:
    """Offer every ``payload`` to ``sender`` once and add ``outcome``, 'sent' or 'failed'.

    ``notes`` has one row per ``(ledger, seq)``; ``journal`` is a folder that all
    executors share.  A refusal or an error of the sender is recorded, not retried, and
    does not stop the others.
    """

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Journal(f"{journal}/{TaskContext.get().partitionId():05d}")
        with known.file:
            for rows in batches:
                yield rows.assign(outcome=[known.post(*row, sender) for row in zip(rows["ledger"], rows["seq"], rows["payload"])])

    shared = notes.select("ledger", "seq", "payload").repartition(SHARES, "ledger", "seq")
    return shared.mapInPandas(post, "ledger string, seq bigint, payload string, outcome string")
