"""A plain sequential walk of the tracking contract, used as the test oracle.

It processes each ledger's clean calls one at a time in ``seq`` order and keeps
the contract's state in dictionaries, exactly as the contract would.
"""

from __future__ import annotations

from collections import defaultdict

ZERO_HASH = "0x" + "0" * 64
ZERO_ADDRESS = "0x" + "0" * 40


def replay(calls: list[dict]) -> dict:
    by_ledger = defaultdict(list)
    for call in calls:
        by_ledger[call["ledger"]].append(call)
    outcomes, registry, updates, owners, grants = {}, [], [], [], []
    for ledger, rows in by_ledger.items():
        rows.sort(key=lambda r: r["seq"])
        owner = None
        allowed = {}
        hashes = set()
        id_hash = {}
        counts = defaultdict(int)
        owner_rows = []
        grant_rows = defaultdict(list)
        for r in rows:
            m, s, seq = r["method"], r["sender"], r["seq"]
            is_owner = owner is not None and owner != ZERO_ADDRESS and s == owner
            err = None
            if m == "deploy":
                if seq == 0:
                    owner = s
                    owner_rows.append([ledger, s, seq, None])
                else:
                    err = "Ledger already deployed"
            elif m in ("transferOwnership", "renounceOwnership"):
                if not is_owner:
                    err = "Ownable: caller is not the owner"
                elif m == "transferOwnership" and r["target"] == ZERO_ADDRESS:
                    err = "Ownable: new owner is the zero address"
                else:
                    owner = r["target"] if m == "transferOwnership" else ZERO_ADDRESS
                    if owner_rows:
                        owner_rows[-1][3] = seq
                    owner_rows.append([ledger, owner, seq, None])
            elif m == "setAuthorized":
                if not is_owner:
                    err = "Ownable: caller is not the owner"
                else:
                    allowed[r["target"]] = r["allowed"]
                    grant_rows[r["target"]].append([ledger, r["target"], r["allowed"], seq, None])
            else:
                permitted = is_owner or allowed.get(s, False)
                if m == "updateItem" and not (0 <= r["status"] <= 6):
                    err = "Invalid status"
                elif not permitted:
                    err = "Not authorized"
                elif m == "registerItem":
                    h, i = r["item_hash"], r["item_id"]
                    if h in hashes:
                        err = "Item hash already registered"
                    elif id_hash.get(i, ZERO_HASH) != ZERO_HASH:
                        err = "Item ID already registered"
                    else:
                        hashes.add(h)
                        id_hash[i] = h
                        registry.append((ledger, i, h, seq))
                else:
                    i = r["item_id"]
                    updates.append(
                        (ledger, i, counts[(i,)], seq, s, r["status"], r["note"], id_hash.get(i, ZERO_HASH))
                    )
                    counts[(i,)] += 1
            outcomes[(ledger, seq)] = (err is None, err)
        owners.extend(tuple(o) for o in owner_rows)
        for rows_g in grant_rows.values():
            for a, b in zip(rows_g, rows_g[1:]):
                a[4] = b[3]
            grants.extend(tuple(g) for g in rows_g)
    return {"outcomes": outcomes, "registry": registry, "updates": updates, "owners": owners, "grants": grants}
