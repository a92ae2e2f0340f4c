"""Token ids of whole texts under a byte-level BPE vocabulary stored as ranks."""

from __future__ import annotations

import base64

import numpy as np

from quarry.llm.units import UnitCache

#: How the tokenizer splits texts before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class BytePairEncoder:
    """Encodes units of text; ``path`` names a file of base64 tokens with their ranks."""

    def __init__(self, path: str):
        import tiktoken
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]

    def __call__(self, units: list[bytes]) -> tuple[list[int], np.ndarray, np.ndarray]:
        """The order in which units were encoded, all their ids in a row, and how many each has.

        Units of one space and a word that ends in ASCII are encoded in one call;
        their tokens never reach across units, so token lengths tell them apart.
        """
        plain = [i for i, u in enumerate(units) if u[0] == 32 and 32 < u[-1] < 128 and len(u) > 1 and u[1] > 32]
        ids = np.array(self._encoding.encode_ordinary(b"".join([units[i] for i in plain]).decode()), np.uint32)
        ends = np.cumsum([len(units[i]) for i in plain], dtype=np.int64)
        cuts = np.searchsorted(np.cumsum(self._lengths[ids]), ends) + 1
        others = sorted(set(range(len(units))).difference(plain))
        single = [self._encoding.encode_ordinary(units[i].decode()) for i in others]
        return (plain + others,
                np.concatenate([ids, np.array([t for own in single for t in own], np.uint32)]),
                np.concatenate([np.diff(cuts, prepend=0), np.array([len(own) for own in single], np.int64)]))


def token_cache(path: str) -> UnitCache:
    """A cache of token ids for one task."""
    return UnitCache(BytePairEncoder(path))
