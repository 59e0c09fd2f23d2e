"""A common interface over tokenizer libraries that also exposes the bytes of each token."""

from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridcast.llm.batches import ByteStrings
from gridcast.llm.tokenizing import (
    PROBE_TEXT,
    TextEncoder,
    load_encoder,
    packed,
    find_word_boundaries,
)

# Bytes that map to themselves in a byte-level vocabulary. The remaining bytes are escaped, in
# order, as the code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_SPACE_MARK = "▁"

# Protobuf fragment that sets `normalizer_spec.add_dummy_prefix` to false when appended to a model.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


class Vocabulary(NamedTuple):
    """An encoder that adds no prefix or special tokens, and each token's bytes indexed by id."""

    encoder: TextEncoder
    tokens: pa.Array


def load_byte_level(tokenizer_file: str) -> Vocabulary:
    """Load a byte-level vocabulary from a `tokenizers` file."""
    escaped_bytes = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
    unescape_table = {0x100 + index: byte for index, byte in enumerate(escaped_bytes)}
    encoder = load_encoder(tokenizer_file)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    entries = (
        tokenizer.id_to_token(token_id) or "" for token_id in range(encoder.id_count)
    )
    tokens = [
        entry.translate(unescape_table).encode("latin-1", "replace")
        for entry in entries
    ]
    return Vocabulary(encoder, pa.array(tokens, pa.large_binary()))


def load_sentencepiece(model_file: str) -> Vocabulary:
    """Load a SentencePiece model with its dummy prefix (the added leading space) disabled."""
    model = SentencePieceProcessor(
        model_proto=Path(model_file).read_bytes() + _NO_DUMMY_PREFIX
    )

    def get_token_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace(_SPACE_MARK, " ").encode()

    def encode(texts: list[str]) -> list[bytes]:
        return list(map(packed, model.encode(texts, num_threads=1)))

    tokens = pa.array(map(get_token_bytes, range(len(model))), pa.large_binary())
    no_piece_spans_words = (
        len(find_word_boundaries(ByteStrings.of(tokens))) == len(tokens) + 1
    )
    probe_matches = TextEncoder(encode, len(tokens))(
        pa.array([PROBE_TEXT])
    ).to_pylist() == encode([PROBE_TEXT])
    by_word = no_piece_spans_words and probe_matches
    return Vocabulary(TextEncoder(encode, len(tokens), by_word=by_word), tokens)
