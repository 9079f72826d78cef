"""Byte-pair encoding and decoding of whole documents with a public tokenizer's vocabulary."""

from __future__ import annotations

import json
import re
import unicodedata
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlab.session import ship_package

# Words whose tokens a worker keeps; the older half is let go when they are more. Bounds memory, not results.
REMEMBERED = 800_000
# Documents encoded into one Arrow batch.
BATCH_DOCUMENTS = 256
# Unicode white space. str.split() also splits at the four separators \x1c-\x1f, which are not.
SPACE = "\t-\r \x85\xa0  -     　"
# Letters and digits of Unicode 17 and later: the tokenizers library, at Unicode 16, takes them for symbols.
LATER = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f")
# Small letters of the capitals that came with Unicode 16 and 17, which str.lower() may not know.
SMALL = {0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7DA: 0xA7DB, 0xA7DC: 0x019B,
         0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, **{0x16EA0 + i: 0x16EBB + i for i in range(25)},
         **{0x10D50 + i: 0x10D70 + i for i in range(22)}}


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Tokenizer:
    """Encodes and decodes as a ``tokenizers`` file with word ends describes.

    Such files normalise to composed lower-case text without white space, split
    it with a pattern, and mark the last symbol of each piece with a suffix.
    Strings of the file's special tokens are matched first, in the raw text.
    """

    def __init__(self, description: str):
        spec = json.loads(description)
        model, steps = spec["model"], [n["type"] for n in spec["normalizer"]["normalizers"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"] or not split["invert"]:
            raise ValueError("the file describes another kind of tokenizer")
        self.suffix, self.pattern = model["end_of_word_suffix"] or "", split["pattern"]["Regex"]
        self.ids = dict(model["vocab"])
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        pairs = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in merges]
        self.ranks = {(a, b): rank for rank, (a, b, _) in reversed(list(enumerate(pairs)))}
        self.joined = [c for _, _, c in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: s for s, i in (self.ids | self.special).items()}
        self._ready()

    def _ready(self) -> None:
        self._pieces, self._later = regex.compile(self.pattern), re.compile(f"[{LATER}]")
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # Ids of a byte inside a piece and at its end; a byte outside the vocabulary is left out.
        self._inner = [self.ids.get(x, -1) for x in byte_letters()]
        self._last = [self.ids.get(x + self.suffix, -1) for x in byte_letters()]
        self._words, self._parts = _Remembered(self._encode_word), _Remembered(self._encode_piece)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k[0] != "_"}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._ready()

    def merge(self, symbols: list[int]) -> list[int]:
        """Join neighbouring symbols, always the pair of lowest rank, the leftmost among equals.

        Pairs wait in a priority queue as one number, rank before place; the
        symbols form a doubly linked list. A queued pair whose symbols have
        changed since is stale and skipped.
        """
        n, get, joined = len(symbols), self.ranks.get, self.joined
        place = n.bit_length()
        mask = (1 << place) - 1
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        queue = [rank << place | i for i, rank in enumerate(map(get, zip(symbols, symbols[1:]))) if rank is not None]
        heapify(queue)
        while queue:
            top = heappop(queue)
            i, rank = top & mask, top >> place
            j = after[i]
            if j < 0 or get((symbols[i], symbols[j])) != rank:
                continue
            symbols[i] = new = joined[rank]
            symbols[j] = -1
            after[i] = right = after[j]
            after[j] = -1
            left = before[i]
            if right >= 0:
                before[right] = i
                rank = get((new, symbols[right]))
                if rank is not None:
                    heappush(queue, rank << place | i)
            if left >= 0:
                rank = get((symbols[left], new))
                if rank is not None:
                    heappush(queue, rank << place | left)
        return [s for s in symbols if s >= 0]

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8", "replace")
        symbols = [*map(self._inner.__getitem__, data[:-1]), self._last[data[-1]]]
        return tuple(self.merge([s for s in symbols if s >= 0] if -1 in symbols else symbols))

    def _encode_word(self, word: str) -> tuple[int, ...]:
        """Tokens of a normalised string without white space."""
        if word.isascii():
            pieces = self._pieces.findall(word)
        else:
            word = word.translate(SMALL)
            pieces = [word[slice(*m.span())] for m in self._pieces.finditer(self._later.sub("\uffff", word))]
        return self._encode_piece(word) if pieces == [word] else tuple(
            chain.from_iterable(map(self._parts.__getitem__, pieces)))

    def _encode_plain(self, text: str) -> list[tuple[int, ...]]:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = re.split(f"[{SPACE}]+", text) if re.search("[\x1c-\x1f]", text) else text.split()
        return [self._words[w] for w in words if w]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; null and empty texts have none."""
        text, out = text or "", []
        for part in self._special.split(text) if self._special else [text]:
            out += [(self.special[part],)] if part in self.special else self._encode_plain(part)
        return np.fromiter(chain.from_iterable(out), np.int32)

    def decode(self, ids) -> str:
        """The vocabulary strings of the ids, set apart by single spaces as a file without a decoder has them."""
        return " ".join(map(self.names.__getitem__, ids))


class _Remembered(dict):
    """Results of a function by argument; when full, only those used since the last time stay."""

    def __init__(self, of):
        super().__init__()
        self.of, self.older = of, {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        found = self.older.get(key)
        self[key] = found = self.of(key) if found is None else found
        return found


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Read a tokenizer file; the path may be local to the driver or in any store that Spark reads."""
    if "://" in path:
        return Tokenizer(spark.read.text(path, wholetext=True).first()[0])
    with open(path, encoding="utf-8") as f:
        return Tokenizer(f.read())


def encode_documents(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text", ids_col: str = "token_ids",
                     decoded_col: str | None = None) -> DataFrame:
    """Add the token ids of every whole text, and on request the text decoded from them.

    Null and empty texts get an empty list and an empty string. All rows and
    columns of ``docs`` stay, repeated rows included; a column named as one of
    the new ones is replaced. Nothing is truncated or padded. The vocabulary,
    whose size the tokenizer file fixes, is sent to every executor.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    added = [ids_col, *[decoded_col] * bool(decoded_col)]
    rest = [c for c in docs.columns if c not in (text_col, *added)]
    keep_text = text_col not in added

    def encode(batches):
        own = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_DOCUMENTS):
                batch = whole.slice(at, BATCH_DOCUMENTS)
                ids = [own.encode(x) for x in batch.column("__text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                columns = [batch.column(i) for i in range(batch.num_columns - 1)]
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate(ids) if ids else np.empty(0, np.int32)))
                if decoded_col:
                    columns.append(pa.array([own.decode(x.tolist()) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kept = [docs[c] for c in docs.columns if c in rest or (c == text_col and keep_text)]
    source = docs.select(*kept, docs[text_col].cast("string").alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(ids_col, T.ArrayType(T.IntegerType()))])
    if decoded_col:
        schema = schema.add(decoded_col, T.StringType())
    names = schema.names
    return source.mapInArrow(encode, schema)
