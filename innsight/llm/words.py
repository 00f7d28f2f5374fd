"""Per-word caching around a tokenizer, for tasks that tokenize whole texts.

A tokenizer that drops white space treats the stretches between white space
independently, so the result for a text is the concatenation of the results
for its stretches. Natural text repeats most stretches; each task therefore
tokenizes a stretch once and looks it up afterwards.
"""

from __future__ import annotations

import ctypes
import gc
import json
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

# str.split() also splits at these four control characters, which the
# tokenizer treats as symbols.
_NOT_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")
_SPACE = re.compile("[^\\S\x1c-\x1f]+")


def stretches(text: str | None) -> list[str]:
    """The parts of ``text`` between white space; none for null or empty text."""
    if not text:
        return []
    if any(c in text for c in _NOT_SPACE):
        return [part for part in _SPACE.split(text) if part]
    return text.split()


def numbered_stretches(texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """The stretches of all texts as numbers, the distinct ones they stand for, and where each text's end.

    Arrow splits and numbers them, so only distinct ones become Python strings.
    An empty one may stand where a text starts or ends with white space.
    """
    if any(c in text for text in texts if text for c in _NOT_SPACE):
        parts = pa.array(map(stretches, texts), pa.list_(pa.string()))
    else:
        parts = pc.utf8_split_whitespace(pa.array([text or "" for text in texts], pa.string()))
    words = parts.flatten().dictionary_encode()
    # Through NumPy, as making strings one Arrow value at a time takes several times longer.
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    return words.indices.to_numpy(), distinct, parts.offsets.to_numpy()[1:]


class StretchCache(dict):
    """Results per stretch. ``compute`` gets the list of stretches not seen yet.

    At ``limit`` entries the cache starts anew, which bounds a task's memory
    and changes no result.
    """

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 1_000_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def look_up(self, texts: list[str | None]) -> list[list]:
        """The results of each text's stretches, in order."""
        parts = [stretches(text) for text in texts]
        self._fill(set(chain.from_iterable(parts)))
        get = self.__getitem__
        return [list(map(get, own)) for own in parts]

    def results(self, distinct: list[str]) -> list:
        """The results of distinct stretches, in order."""
        self._fill(distinct)
        return list(map(self.__getitem__, distinct))

    def _fill(self, distinct: Iterable[str]) -> None:
        if len(self) > self.limit:
            self.clear()
        missing = [p for p in distinct if p not in self]
        self.update(zip(missing, self.compute(missing), strict=True))


_held: dict = {}


def release() -> None:
    """Drop what :func:`held` keeps and give free memory back to the system.

    Workers live through many steps beside the JVM, and without this keep the
    most they ever used.
    """
    _held.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some systems have it
    if trim:
        trim(0)


def held(key: tuple, build: Callable):
    """What ``build`` returns, kept for a worker process's later tasks until another key takes its place.

    Workers serve many steps; one slot keeps their caches from adding up.
    """
    if key not in _held:
        release()
        _held[key] = build()
    return _held[key]


def slices(texts: list, size: int = 256):
    """Consecutive slices of a batch, so that caches grow in small steps."""
    for at in range(0, len(texts), size):
        yield texts[at:at + size]


def read_spec(path: str) -> str:
    """The content of a tokenizer file, to be sent to the tasks.

    Only word-level byte-pair tokenizers that drop white space are accepted:
    with any other, stretches would not be independent.
    """
    with open(path, encoding="utf-8") as f:
        text = f.read()
    spec = json.loads(text)
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [spec.get("pre_tokenizer") or {}])
    drops_space = any(s.get("type") == "Split" and s.get("behavior") == "Removed" for s in steps)
    if spec["model"].get("type", "BPE") != "BPE" or not drops_space:
        raise ValueError(f"{path} is not a byte-pair tokenizer that drops white space")
    return text


@lru_cache(maxsize=2)
def load(spec: str) -> Tokenizer:
    """The tokenizer without truncation and padding, one per worker process."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Splitter:
    """Cuts a stretch into added tokens and the units that merging works on."""

    # Below this code point every string is in normal form already, and
    # lower case and letter classes are the same in all Unicode versions.
    PLAIN = "\u0300"

    def __init__(self, spec: str):
        self.tokenizer = load(spec)
        content = json.loads(spec)
        self.added = {t["content"]: t["id"] for t in content.get("added_tokens") or []}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.marks = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.added else None
        steps = content["pre_tokenizer"].get("pretokenizers", [content["pre_tokenizer"]])
        pattern = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        self.find = regex.compile(pattern).findall
        normalizer = content.get("normalizer") or {}
        kinds = {n["type"] for n in normalizer.get("normalizers", [normalizer]) if n}
        self.lowers = "Lowercase" in kinds and kinds <= {"NFC", "Replace", "Lowercase"}
        # The tokenizer's printable symbol for each byte of UTF-8.
        symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        two = [bytes([194 + i // 64, 128 + i % 64]).decode() for i in range(64 * 30)]
        seen = {c: symbols.pre_tokenize_str(c)[0][0] for c in [*map(chr, range(33, 127)), *two]}
        self.symbols = str.maketrans(seen)
        plain = "".join(c for c in map(chr, range(33, ord(self.PLAIN))) if c.isprintable() and max(c.lower()) < self.PLAIN)
        self._plain = re.compile(f"[{re.escape(plain)}]+")

    def is_plain(self, stretch: str) -> bool:
        """Whether lower case is all that the tokenizer's normal form changes in ``stretch``."""
        return self.lowers and self._plain.fullmatch(stretch) is not None

    def units(self, stretch: str) -> list[str | int]:
        """Added tokens as ids, everything else as strings of byte symbols."""
        if not stretch:
            return []
        if self.marks and self.marks.search(stretch):
            return [u for part in self.marks.split(stretch) if part
                    for u in ([self.added[part]] if part in self.added else self._units(part))]
        return self._units(stretch)

    def _units(self, part: str) -> list[str]:
        if self.lowers and max(part) < self.PLAIN:
            found = self.find(part.lower())
            if max(part) > "~" or min(part) < "!":
                if all(map(self.PLAIN.__gt__, "".join(found))) and min(part) >= "!" and "\x7f" not in part:
                    return [u.translate(self.symbols) for u in found]
            else:
                return found
        normal = self.tokenizer.normalizer.normalize_str(part)
        return [unit for unit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
