"""Vectorized byte-level BPE over ragged arrays.

The distinct pre-tokens of a batch are concatenated into one array. Each iteration merges the lowest-ranked
adjacent pair of every pre-token at once. Pre-tokens with no mergeable pair left are removed from the array,
so the cost of an iteration depends only on those still active.
"""

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from wickline.llm.batches import (
    Ragged,
    run_start_per_position,
    lengths_to_offsets,
    find_run_starts,
)
from wickline.llm.pretokens import character_classes, pretoken_offsets
from wickline.llm.vocabularies import byte_alphabet

_UNKNOWN_RANK = -1


@dataclass(frozen=True)
class ByteBpe:
    """A BPE tokenizer. ``pairs`` (two ids packed into an int64) and ``products`` (merged ids) are indexed by rank."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    products: np.ndarray
    special_ids: dict[bytes, int]
    classes: np.ndarray

    @property
    def greatest_id(self) -> int:
        """The maximum token id that encoding can produce."""
        return int(
            max(
                self.byte_ids.max(),
                self.products.max(initial=0),
                *self.special_ids.values(),
            )
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        tokens, pretokens = self._tokenize(texts)
        return np.diff(
            lengths_to_offsets(tokens.lengths[pretokens.values])[pretokens.offsets]
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        tokens, pretokens = self._tokenize(texts)
        ids = tokens.take(pretokens.values)
        return Ragged(ids.values, ids.offsets[pretokens.offsets])

    def _tokenize(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return the token ids of each distinct pre-token, and each text as indices into those pre-tokens."""
        data = Ragged.from_binary(texts)
        offsets = pretoken_offsets(data, self.classes, list(self.special_ids))
        # Prepend the special tokens so that they get the first dictionary indices.
        special = pa.array(list(self.special_ids), pa.binary())
        dict_array = pa.concat_arrays(
            [special, Ragged(data.values, offsets).to_binary()]
        ).dictionary_encode()
        pretoken_bytes = Ragged.from_binary(dict_array.dictionary[len(special) :])
        symbols = Ragged(
            np.concatenate(
                [
                    np.array(list(self.special_ids.values()), np.int32),
                    self.byte_ids[pretoken_bytes.values],
                ]
            ),
            np.concatenate(
                [np.arange(len(special)), len(special) + pretoken_bytes.offsets]
            ),
        )
        pretoken_indices = dict_array.indices.to_numpy()[len(special) :]
        return self._merge(symbols), Ragged(
            pretoken_indices, np.searchsorted(offsets, data.offsets)
        )

    def _merge(self, sequences: Ragged) -> Ragged:
        symbols = sequences.values.copy()
        seq_ids = sequences.owners()
        ranks = np.full(len(symbols), _UNKNOWN_RANK, np.int32)
        finished_symbols = [symbols[:0]]
        finished_seq_ids = [seq_ids[:0]]
        while len(symbols):
            changed = np.flatnonzero(ranks == _UNKNOWN_RANK)
            ranks[changed] = self._ranks(symbols, seq_ids, changed)
            starts = find_run_starts(seq_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            is_active = min_ranks < len(self.pairs)
            finished_symbols.append(symbols[~is_active])
            finished_seq_ids.append(seq_ids[~is_active])

            positions = np.flatnonzero((ranks == min_ranks) & is_active)
            # For overlapping pairs, as in "aaa", merge every other occurrence starting from the left.
            indices = np.arange(len(positions))
            positions = positions[
                (indices - run_start_per_position(positions - indices)) % 2 == 0
            ]
            symbols[positions] = self.products[ranks[positions]]
            ranks[positions] = ranks[positions - 1] = _UNKNOWN_RANK
            is_active[positions + 1] = False
            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            seq_ids = seq_ids[active_indices]
            ranks = ranks[active_indices]

        seq_ids = np.concatenate(finished_seq_ids)
        lengths = np.bincount(seq_ids, minlength=len(sequences.lengths))
        return Ragged(
            np.concatenate(finished_symbols)[np.argsort(seq_ids, kind="stable")],
            lengths_to_offsets(lengths),
        )

    def _ranks(
        self, symbols: np.ndarray, seq_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position, or ``len(self.pairs)`` if there is none."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        ranks = self._rank_of_pair.get_indexer(
            _encode_pair(symbols[positions], symbols[next_positions])
        )
        is_mergeable = (
            (ranks >= 0)
            & (next_positions > positions)
            & (seq_ids[next_positions] == seq_ids[positions])
        )
        return np.where(is_mergeable, ranks, len(self.pairs))

    @cached_property
    def _rank_of_pair(self) -> pd.Index:
        return pd.Index(self.pairs)


def load_byte_bpe(path: str | Path) -> ByteBpe:
    """Load a byte-level BPE tokenizer from a ``tokenizers`` JSON file."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported = [
        spec["normalizer"],
        model["type"] != "BPE",
        splitter.get("type") != "ByteLevel"
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    ids = model["vocab"]
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    table = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in merges], np.int32
    ).reshape(-1, 3)
    return ByteBpe(
        byte_ids=np.array([ids[character] for character in byte_alphabet()], np.int32),
        pairs=_encode_pair(table[:, 0], table[:, 1]),
        products=table[:, 2].copy(),
        special_ids={token["content"].encode(): token["id"] for token in added_tokens},
        classes=character_classes(),
    )


def _encode_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
