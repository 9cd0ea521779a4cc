"""Text encoding with a ``tokenizers`` vocabulary and a per-worker word cache.

Word-based tokenizers never merge tokens across certain boundaries. Texts are split at those
boundaries, only uncached words are tokenized, and the ids are reassembled with NumPy. The result
is identical to encoding each text whole, which is the fallback for tokenizers not known to work
this way.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from closebell.llm.memory import text_chunks
from closebell.llm.ragged import Ragged, offsets_of

ID_TYPE = np.dtype("<u4")

# Intermediate arrays take tens of times as much memory as the chunk itself.
_CHUNK_BYTES = 1024 * 1024
_CACHE_BYTES = 32 * 1024 * 1024
_LATIN_TO_CYRILLIC = range(0x530)

# Tokenizer pipeline steps that process each word independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
# These pre-tokenizers never merge a visible character with following whitespace, or a letter with
# following punctuation. A space or newline directly before a word never merges with the preceding
# text, and the newline remains a separate token.
_NOT_A_SPACE = rb"[A-Za-z\xc3-\xe0\xe4-\xed]"
_CUT_BETWEEN = rb"[!-~][ \n]|[A-Za-z][!-/:;?@]|\n" + _NOT_A_SPACE
_CUT_BEFORE = rb"[ \n]" + _NOT_A_SPACE


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer loaded once and broadcast, so executors do not need a copy of its file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.largest_id = max(Tokenizer.from_str(definition).get_vocab().values())
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batch: pa.RecordBatch, end_id: int
    ) -> Iterator[tuple[pa.Array, Ragged]]:
        """Yield chunks of ``doc_id`` values and the token ids of their ``text``. Runs on executors.

        ``end_id`` is appended to each text and no other token is added. Nulls are treated as empty.
        """
        # Workers retain broadcast values across tasks, so the word cache is reused as well.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = WordEncoder(state["definition"])
        for start, texts in text_chunks(batch["text"], _CHUNK_BYTES):
            yield batch["doc_id"].slice(start, len(texts)), state["encoder"].encode(
                texts, end_id
            )


class WordEncoder:
    """A tokenizer that caches token ids per word, up to ``cache_bytes``."""

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES) -> None:
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        can_split = _supports_word_caching(json.loads(definition))
        self._cuts = (
            _byte_pairs(_CUT_BETWEEN) | _byte_pairs(_CUT_BEFORE) << 1
        ) * can_split
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = _spellings(self._tokenizer) if can_split else {}
        letters = "".join(filter(str.isalpha, map(chr, self._spellings)))
        self._is_plain = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = Ragged(np.empty(0, ID_TYPE), offsets_of([]))

    def encode(self, texts: Ragged, end_id: int) -> Ragged:
        """Return the token ids of each UTF-8 text, followed by ``end_id``."""
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        split_flags = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[texts.offsets] = True
        # Ignore byte pairs that span two texts.
        is_boundary[:-2] |= (split_flags > 1) & ~is_boundary[1:-1]
        is_boundary[1:-1] |= (split_flags & 1).view(bool)
        word_offsets = np.flatnonzero(is_boundary)
        words = Ragged(data, word_offsets).to_texts().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices.to_numpy())
        bounds = ids.offsets[np.searchsorted(word_offsets, texts.offsets)]
        return Ragged(
            np.insert(ids.values, bounds[1:], end_id), bounds + np.arange(len(bounds))
        )

    def _look_up(self, words: pa.Array) -> Ragged:
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        uncached_words = words.take(misses)
        ids = self._ids.followed_by(self._tokenize(uncached_words))
        self._words, self._ids = pa.concat_arrays([self._words, uncached_words]), ids
        if (
            self._words.nbytes + ids.values.nbytes + ids.offsets.nbytes
            > self._cache_bytes
        ):
            # Frequent words tend to appear early, so evict the newer half of the cache.
            half = len(self._words) // 2
            self._words, self._ids = self._words.slice(0, half), ids.slice(0, half)
        return ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> Ragged:
        """Tokenize words, passing plain alphabetic ones directly to the model for a 4x speedup."""
        model = self._tokenizer.model
        ids = []
        offsets = [0]
        for word in words.to_numpy(zero_copy_only=False):
            if self._is_plain(word):
                ids += [
                    token.id
                    for token in model.tokenize(word.translate(self._spellings))
                ]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return Ragged(np.array(ids, ID_TYPE), np.array(offsets))


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each letter that doesn't split a word, to its pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    char_map = {ord(" "): pre_tokenize(" a")[0][:-1]}
    for letter in filter(str.isalpha, map(chr, _LATIN_TO_CYRILLIC)):
        if (
            len(words := pre_tokenize(f"a{letter}a")) == 1
            and words[0][0] == words[0][-1] == "a"
        ):
            char_map[ord(letter)] = words[0][1:-1]
    return char_map


def _byte_pairs(pattern: bytes) -> np.ndarray:
    """Build a lookup table over all byte pairs: 1 where ``pattern`` matches, otherwise 0."""
    matches = re.compile(pattern).match
    return np.array(
        [bool(matches(pair.to_bytes(2))) for pair in range(1 << 16)], np.uint8
    )


def _supports_word_caching(definition: dict) -> bool:
    normalizer = definition.get("normalizer")
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and any(supported.items() <= first.items() for supported in _WORD_SPLITTERS)
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in rest
        )
        and all(
            re.fullmatch(r"<\S*", token["content"])
            and not re.search(_CUT_BETWEEN, token["content"].encode())
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition.get("added_tokens", [])
        )
    )
