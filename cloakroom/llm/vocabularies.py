"""Load public tokenizers from vocabulary files and broadcast them to Spark tasks."""

import base64
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cloakroom.llm.arrays import Words, get_bytes_and_offsets

# Pre-tokenization pattern for byte-level vocabularies. Tokens never cross pre-token boundaries.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_MAX_FILE_BYTES = 64 << 20
_MAX_CACHED_WORDS = 500_000


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


class BroadcastVocabulary:
    """A broadcast vocabulary file, loaded lazily once per Python worker."""

    def __init__(
        self, spark: SparkSession, path: str, loader: Callable[[bytes], object]
    ):
        if Path(path).stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary")
        self._held = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})
        self._load = loader

    def loaded(self) -> object:
        cache = self._held.value
        if "loaded" not in cache:
            cache["loaded"] = self._load(cache["file"])
        return cache["loaded"]


def load_ranks(file: bytes) -> tiktoken.Encoding:
    """Load a byte-level vocabulary with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class TextEncoder:
    """Encodes texts with a tokenizer loaded from JSON, without adding special tokens.

    If the tokenizer discards whitespace, texts are encoded word by word so that each distinct word
    is encoded only once. Otherwise, each text is encoded as a whole.
    """

    def __init__(self, file: bytes):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        encoded_text, *encoded_words = self._encode(
            [" a b,\t\n\v\f\r c ", "a", "b,", "c"]
        )
        self._drops_white_space = encoded_text == b"".join(encoded_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        if self._drops_white_space:
            words = Words.of(texts)
            data, offsets = get_bytes_and_offsets(
                self._encode_words(words.vocabulary).take(words.codes)
            )
            offsets = offsets[words.offsets]
        else:
            data, offsets = get_bytes_and_offsets(
                pa.array(self._encode(texts.to_pylist()), pa.large_binary())
            )
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _encode_words(self, vocabulary: pa.Array) -> pa.Array:
        words = vocabulary.to_numpy(zero_copy_only=False)
        token_ids = np.fromiter(map(self._known.get, words), object, len(words))
        is_cache_miss = np.equal(token_ids, None)
        token_ids[is_cache_miss] = np.fromiter(
            self._encode(words[is_cache_miss].tolist()), object
        )
        if len(self._known) < _MAX_CACHED_WORDS:
            self._known.update(
                zip(words[is_cache_miss], token_ids[is_cache_miss], strict=True)
            )
        return pa.array(token_ids, pa.large_binary())

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]
