"""Byte-level BPE encoding and decoding as column functions, for vocabularies in the `tokenizer.json` format."""

import json
import os
import re
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size
from tokenizers import Regex
from tokenizers.decoders import Replace

from wayside.llm.corpus import make_text_udf
from wayside.llm.kernels import pieces
from wayside.llm.kernels.merges import MergeTable
from wayside.llm.kernels.words import flatten_to_bytes, counts_to_offsets, batch_slices

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
CHUNK_BYTES = 8 << 20
CHUNK_TOKENS = 1 << 18


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE codec, about 3 MB for 50,000 tokens. It is serialised with the tasks, so only the driver needs the file."""

    merges: MergeTable
    id_of_byte: np.ndarray
    bytes_of_id: pa.Array
    added_tokens: dict[bytes, int]
    character_classes: np.ndarray

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without adding special tokens, truncating or padding.

        Null and empty texts produce an empty array. A special token that appears in the text is encoded as its id.
        """
        return make_text_udf(self.encode_texts, "array<int>", CHUNK_BYTES)(text)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token `ids` and their `decoded` text. Computing them separately would encode twice."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_ids(ids)], ["ids", "decoded"]
            )

        return make_text_udf(
            encode_and_decode, "ids array<int>, decoded string", CHUNK_BYTES
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        Invalid UTF-8 becomes U+FFFD. Null and unknown ids are skipped, and a null array decodes to an empty string.
        """

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self.decode_ids(id_lists)

        return arrow_udf(decode_batch, "string")(ids)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Split texts into pre-tokens, apply merges once per distinct pre-token, and reassemble the ids in order."""
        content, text_offsets = flatten_to_bytes(texts)
        added_spans = self._added_token_spans(content, text_offsets)
        is_boundary = pieces.find_pretoken_boundaries(
            content, np.append(text_offsets, added_spans), self.character_classes
        )
        for start, stop in added_spans:
            is_boundary[start + 1 : stop] = False
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        pretokens = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        token_ids = self._encode_pieces(pretokens.dictionary).take(pretokens.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(offsets.searchsorted(text_offsets)), token_ids.values
        )

    def decode_ids(self, id_lists: pa.Array) -> pa.Array:
        chunks = batch_slices(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), CHUNK_TOKENS
        )
        return pa.concat_arrays(
            [self._decode_lists(id_lists[chunk]) for chunk in chunks]
        )

    def _decode_lists(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unk_id = len(self.bytes_of_id) - 1
        content, offsets = flatten_to_bytes(
            self.bytes_of_id.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        bounds = offsets[
            counts_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ].tolist()
        return pa.array(
            [
                content[start:stop].decode(errors="replace")
                for start, stop in zip(bounds, bounds[1:])
            ]
        )

    def _encode_pieces(self, pretokens: pa.Array) -> pa.Array:
        content, offsets = flatten_to_bytes(pretokens)
        ids, offsets = self.merges.apply(
            self.id_of_byte[np.frombuffer(content, np.uint8)], offsets
        )
        added_index = pc.index_in(
            pretokens, pa.array(self.added_tokens, pa.large_binary())
        )
        added_ids = pa.array(
            [[token_id] for token_id in self.added_tokens.values()],
            pa.list_(pa.int32()),
        )
        indices = np.where(
            added_index.is_valid(),
            added_index.fill_null(0).to_numpy() + len(pretokens),
            np.arange(len(pretokens)),
        )
        return pa.concat_arrays(
            [pa.ListArray.from_arrays(offsets, ids), added_ids]
        ).take(indices)

    def _added_token_spans(
        self, content: bytes, text_offsets: np.ndarray
    ) -> np.ndarray:
        spans = []
        if found_tokens := sorted(
            (token for token in self.added_tokens if token in content),
            key=len,
            reverse=True,
        ):
            pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
            for start, stop in zip(text_offsets, text_offsets[1:]):
                spans += [
                    match.span() for match in pattern.finditer(content, start, stop)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)


def load_codec(path: str | None = None) -> BytePairCodec:
    """Read a byte-level BPE vocabulary; by default `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names.

    Files that ask for more, such as a normaliser, dropout or word-end markers, are refused.
    """
    config = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)).read_bytes()
    )
    _validate_byte_level_bpe(config)
    vocabulary = config["model"]["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = np.array(
        [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ],
        int,
    )
    added_tokens = {
        token["content"].encode(): token["id"]
        for token in config.get("added_tokens", ())
    }

    alphabet = _build_byte_alphabet()
    to_latin1 = {ord(char): byte for byte, char in enumerate(alphabet)}
    id_to_bytes = {
        token_id: token.translate(to_latin1).encode("latin-1")
        for token, token_id in vocabulary.items()
    }
    id_to_bytes |= {token_id: token for token, token_id in added_tokens.items()}
    return BytePairCodec(
        MergeTable(merges.reshape(-1, 3)),
        np.array([vocabulary[char] for char in alphabet], np.int32),
        pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        ),
        added_tokens,
        _build_character_classes(),
    )


def tokenize(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenise the `text` column, adding the token `ids` and their count, `n_tokens`.

    Existing columns with these names are replaced and all others are preserved. Each input row, including
    duplicates, produces one output row, and no shuffle is needed.
    """
    return docs.withColumn("ids", codec.encode("text")).withColumn(
        "n_tokens", size("ids").cast("long")
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", ())
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported.")


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: visible Latin-1 maps to itself, the rest to consecutive code points from U+0100."""
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(substitutes))
        for byte in range(256)
    ]


@cache
def _build_character_classes() -> np.ndarray:
    """Classify every code point. Classes vary by Unicode version, so they are taken from the `tokenizers` library."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    characters = code_points.tobytes().decode("utf-32-le")
    classes = np.full(len(code_points), pieces.OTHER, np.uint8)
    for char_class, pattern in (
        (pieces.LETTER, r"\p{L}"),
        (pieces.NUMBER, r"\p{N}"),
        (pieces.SPACE, r"\s"),
    ):
        matching_chars = Replace(Regex(f"[^{pattern}]+"), "").decode([characters])
        classes[np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes
