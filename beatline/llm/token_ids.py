"""Token ids of whole texts by a compiled BPE library, for jobs that need ids in bulk."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

from beatline.llm.bpe import Encoder, MergeTable, byte_characters

# How byte-level BPE splits text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BulkEncoder:
    """Ids of whole texts, the same as those of the tokenizer file's own library."""

    def __init__(self, source: str):
        spec = json.loads(source)
        vocab, specials = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        tokens = [*byte_characters(), *(a + b for a, b in pairs)]  # in order of rank
        self.source = source
        self.id_of = np.array([vocab[t] for t in tokens] + list(specials.values()), "i8")
        self.encoding = tiktoken.Encoding(
            "bulk", pat_str=WORDS, mergeable_ranks={bytes(map(byte_of.__getitem__, t)): rank for rank, t in enumerate(tokens)},
            special_tokens={t: len(tokens) + n for n, t in enumerate(specials)})

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.id_of[self.encoding.encode_to_numpy(text, allowed_special="all")]
        except ValueError:  # white space of about a million characters is too much for its patterns
            encoder = Encoder(MergeTable(self.source))
            return np.frombuffer(encoder.feed(text) + encoder.finish(), "<u4").astype("i8")


@lru_cache(maxsize=1)
def bulk_encoder(source: str) -> BulkEncoder:
    """One encoder for each Python worker."""
    return BulkEncoder(source)
