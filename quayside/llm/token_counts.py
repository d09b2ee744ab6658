"""Count byte-level BPE tokens without materializing them.

Texts are split into pre-tokens, and BPE merges run once per distinct pre-token in a batch.
"""

import json
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers.pre_tokenizers import ByteLevel

from quayside.llm.arrays import lengths_to_offsets
from quayside.llm.byte_pairs import BpeMerger
from quayside.llm.words import binary_array, map_texts, text_bytes

# Larger slices have a higher share of duplicate pre-tokens, so deduplication saves more work.
_SLICE_BYTES = 8 << 20
_SINGLE_PRETOKEN_PATTERN = r"^ ?\p{L}+$"

_WHITESPACE_END_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
_NOT_WHITESPACE_END = bytes(byte not in _WHITESPACE_END_BYTES for byte in range(256))
_ASCII_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_OTHER_ASCII = bytes(byte < 0x80 and not _ASCII_LETTER[byte] for byte in range(256))


@dataclass(frozen=True)
class MergeRules:
    """A tokenizer's BPE merges and its special tokens, which count as one token each."""

    merger: BpeMerger
    special_tokens: tuple[str, ...] = ()

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load the rules from a ``tokenizers`` JSON file. Only plain byte-level BPE is supported."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(BpeMerger(pairs), tuple(token["content"] for token in added_tokens))


def token_count(text: Column | str, rules: MergeRules) -> Column:
    """Return the token count of each text, without truncation. Requires no shuffle.

    Null or empty text has zero tokens, a special token counts as one, and no BOS or EOS token is
    added. Invalid UTF-8 bytes count as U+FFFD. Each row is counted independently.
    """
    return map_texts(text, _TokenCounter(rules).count_texts, "bigint", _SLICE_BYTES)


class _TokenCounter:
    """Counts tokens chunk by chunk, where a chunk is nearly always a single pre-token."""

    def __init__(self, rules: MergeRules):
        self._specials = sorted(
            map(str.encode, rules.special_tokens), key=len, reverse=True
        )
        self._any_special = re.compile(b"|".join(map(re.escape, self._specials)))
        self._splitter = ByteLevel(add_prefix_space=False)
        self._merger = rules.merger

    def count_texts(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = text_bytes(texts)
        chunk_offsets = self._cuts(data, text_offsets)
        chunks = binary_array(data, chunk_offsets).dictionary_encode()
        distinct_chunks = chunks.dictionary
        counts = np.zeros(len(chunks.dictionary), np.int64)
        is_word = np.array(
            pc.match_substring_regex(
                distinct_chunks.view(pa.large_string()), _SINGLE_PRETOKEN_PATTERN
            )
        )
        counts[is_word] = self._merger.count_all(
            *text_bytes(distinct_chunks.filter(is_word))
        )
        counts[~is_word] = self._count_mixed(
            distinct_chunks.filter(~is_word).to_pylist()
        )
        cumulative_counts = lengths_to_offsets(counts[chunks.indices.to_numpy()])
        return pa.array(
            np.diff(cumulative_counts[np.searchsorted(chunk_offsets, text_offsets)])
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets that no pre-token spans: where letters end or whitespace begins."""

        def build_byte_mask(lookup_table: bytes) -> np.ndarray:
            return np.frombuffer(data.translate(lookup_table), bool)

        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary[1:-1] = build_byte_mask(_NOT_WHITESPACE_END)[:-1] & is_space[1:]
        is_boundary[1:-1] |= (
            build_byte_mask(_ASCII_LETTER)[:-1] & build_byte_mask(_OTHER_ASCII)[1:]
        )
        is_boundary[text_offsets] = True
        if any(special_token in data for special_token in self._specials):
            for start, end in pairwise(text_offsets):
                for match in self._any_special.finditer(data, start, end):
                    is_boundary[match.start() : match.end()] = False
                    is_boundary[list(match.span())] = True
        return np.flatnonzero(is_boundary)

    def _count_mixed(self, chunks: list[bytes]) -> np.ndarray:
        """Count tokens per chunk using the pre-tokenizer, which emits one character per byte."""
        texts = [chunk.decode(errors="replace") for chunk in chunks]
        pretokens_by_chunk = [self._splitter.pre_tokenize_str(text) for text in texts]
        offsets = lengths_to_offsets(
            [
                len(pretoken)
                for pretokens in pretokens_by_chunk
                for pretoken, _ in pretokens
            ]
        )
        counts = self._merger.count_all("".join(texts).encode(), offsets)
        chunk_totals = np.diff(
            lengths_to_offsets(counts)[
                lengths_to_offsets([len(pretokens) for pretokens in pretokens_by_chunk])
            ]
        )
        return np.where([chunk in self._specials for chunk in chunks], 1, chunk_totals)
