import hashlib
import random

import pandas as pd

from custodian.functions.keccak import keccak256_hex, keccak256_many

KNOWN = {
    "": "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470",
    "ITEM123": "b2ba7cf5b4d381c121e11e1eae5dee78ba14c56b5b5afd8df569017fe2eb6bd4",
    '{"itemId":"789"}': "7c8645c663abc8cbf738272c4289a1e356479c6e8eb5d15c8eb451b900fbb31b",
    '{"itemId":"TEST001"}': "56b0ad16add75f03e699d5430e4a4e9d57a7acf55d3007b5c5671b7a49b9223e",
    '{"itemId":"TEST001","createdAt":"2025-11-22T07:50:59.946Z"}': "4f9616a49ad65638a773017c2ac077e05ac193cd586cadad1098294c41f4c7c1",
    "ItemUpdated(string,address,uint8,uint256,string)": "d05004b4c23bdd3a6792531397228a5cc3875e85438fedef3874ab4e5fdd5733",
    "ItemRegistered(string,bytes32,uint256)": "e30295af07f470261ec03ec5f0a3aa090f7282a6956025644244e339da669eaa",
    "OwnershipTransferred(address,address)": "8be0079c531659141344cd1fd0a4f28419497f9722a3daafe3b4186f6b6457e0",
}


def test_known_digests():
    got = keccak256_hex(pd.Series(list(KNOWN)))
    assert list(got) == ["0x" + v for v in KNOWN.values()]


def test_sha3_padding_matches_hashlib_across_block_edges():
    rng = random.Random(7)
    msgs = [bytes(rng.randrange(256) for _ in range(n)) for n in (0, 1, 134, 135, 136, 137, 271, 272, 273, 1000)]
    got = keccak256_many(msgs, pad_byte=0x06)
    assert got == [hashlib.sha3_256(m).digest() for m in msgs]


def test_nulls_pass_through():
    got = keccak256_hex(pd.Series(["a", None, "b"]))
    assert got[1] is None and got[0].startswith("0x") and len(got[2]) == 66
