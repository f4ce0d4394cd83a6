"""Random ledgers (made up for the test) replayed in parallel agree with the sequential walk."""

import datetime as dt
import random

from custodian.operators.ledger import LedgerState
from custodian.sources.calls import CLEAN_COLUMNS
from custodian.sources.schemas import CLEAN_CALLS
from tests.ledger_model import ZERO_ADDRESS, ZERO_HASH, replay


def _random_calls(seed: int, ledgers: int = 60) -> list[dict]:
    rng = random.Random(seed)
    people = ["0x" + format(i, "040x") for i in range(1, 6)]
    hashes = [ZERO_HASH] + ["0x" + format(i, "064x") for i in range(1, 7)]
    ids = ["A", "B", "C", "a", " A", "Ä"]
    base = dt.datetime(2026, 1, 1)
    out = []
    for n in range(ledgers):
        ledger = "0x" + format(1000 + n, "040x")
        length = rng.randrange(1, 60)
        for seq in range(length):
            sender = rng.choice(people)
            row = {c: None for c in CLEAN_COLUMNS}
            row.update(ledger=ledger, seq=seq, ts=base, sender=sender, ingested_at=base)
            if seq == 0:
                row["method"] = "deploy"
            else:
                m = rng.choices(
                    ["setAuthorized", "transferOwnership", "renounceOwnership", "registerItem", "updateItem", "deploy"],
                    weights=[4, 3, 1, 6, 6, 1],
                )[0]
                row["method"] = m
                if m == "setAuthorized":
                    row.update(target=rng.choice(people), allowed=rng.random() < 0.7)
                elif m == "transferOwnership":
                    row["target"] = rng.choice(people + [ZERO_ADDRESS, sender])
                elif m == "registerItem":
                    row.update(item_id=rng.choice(ids), item_hash=rng.choice(hashes))
                elif m == "updateItem":
                    row.update(item_id=rng.choice(ids), status=rng.choice([0, 1, 2, 3, 4, 5, 6, 7, -1]), note=rng.choice(["", " x ", "ok"]))
            out.append(row)
    return out


def test_random_ledgers_match_sequential_walk(spark):
    rows = _random_calls(11)
    calls = spark.createDataFrame([tuple(r[c] for c in CLEAN_COLUMNS) for r in rows], CLEAN_CALLS)
    state = LedgerState(calls, width=8)
    model = replay(rows)
    got = {(r["ledger"], r["seq"]): (r["accepted"], r["error"]) for r in state.outcomes.collect()}
    assert got == model["outcomes"]
    reg = sorted((r["ledger"], r["item_id"], r["item_hash"], r["seq"]) for r in state.registry.collect())
    assert reg == sorted(model["registry"])
    upd = sorted(
        (r["ledger"], r["item_id"], r["update_index"], r["seq"], r["actor"], r["status"], r["note"], r["item_hash"])
        for r in state.updates.collect()
    )
    assert upd == sorted(model["updates"])
    own = sorted(tuple(r) for r in state.owners.collect())
    assert own == sorted(model["owners"])
