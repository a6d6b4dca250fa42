"""Encode texts with a byte-pair vocabulary as a stream, and decode them again.

The encoder is a transducer with bounded lookahead.  From the merge list it
computes how far to the left appending text can still change earlier tokens;
tokens further back than that are final and are emitted, so a word of any length
is encoded in constant memory.  The decoder turns token bytes into text with an
incremental UTF-8 state machine.

Vocabulary files are JSON descriptions of a byte-level BPE whose words end in a
suffix; texts are brought to NFC and lower case, and white space separates words.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from pedalflow.llm.tables import read_table
from pedalflow.llm.text_hash import slices

CACHED_WORDS = 200_000
NO_MERGE = 1 << 30
STEP = 256
# The Unicode White_Space characters; str.split() would also cut at 0x1C-0x1F.
WHITE_SPACE = "\t-\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPLIT = re.compile(f"[^{WHITE_SPACE}]+")


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte:
    itself where Latin-1 prints it, else the next one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], suffix: str) -> int:
    """Symbols after which a token can no longer change, whatever follows.

    Appended text can undo or enable a merge at the boundary; that changes the
    first token there, which can affect a merge of it with its left neighbour,
    but only one later in the list.  So the change travels along chains of merges
    of rising rank, each one's right part starting with the one before's left
    part.  The longest such chain, plus one token, bounds its reach.
    """
    length = lambda token: len(token.removesuffix(suffix))
    reach: dict[str, int] = defaultdict(int)
    furthest = longest = 0
    for left, right in reversed(merges):
        here = length(left) + reach[left]
        furthest, longest = max(furthest, here), max(longest, length(left) + length(right))
        for end in range(1, len(right) + 1):
            if here > reach.get(right[:end], 0):
                reach[right[:end]] = here
    return furthest + longest


class Vocabulary:
    """A vocabulary file's tokens, merges and patterns."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        model = described["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges, self.suffix)
        self.special = {x["content"]: x["id"] for x in described["added_tokens"]}
        self.letters = byte_letters()
        pieces = [x["pattern"]["Regex"] for x in described["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split"]
        self.pieces = regex.compile(pieces[0])
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}


class Encoder:
    """Encodes words of a vocabulary into little-endian 32-bit token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.known, self.known_pieces = _Known(self._encode_chunk), _Known(self._encode_piece)
        specials = "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.special = re.compile(f"({specials})") if specials else None

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges to a list of symbols, lowest rank first, leftmost first.  A
        merge changes the ranks of the two pairs beside it only."""
        rank_of, symbols = self.v.ranks.get, [*symbols]
        ranks = [rank_of(pair, NO_MERGE) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) != NO_MERGE:
            k = ranks.index(best)
            symbols[k: k + 2] = [symbols[k] + symbols[k + 1]]
            del ranks[k]
            if k < len(ranks):
                ranks[k] = rank_of((symbols[k], symbols[k + 1]), NO_MERGE)
            if k:
                ranks[k - 1] = rank_of((symbols[k - 1], symbols[k]), NO_MERGE)
        return symbols

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word, each emitted once no later symbol can change it."""
        held: list[str] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) == self.v.lookahead + STEP:
                used = 0
                for token in self.merged(held):
                    used += len(token.removesuffix(self.v.suffix))
                    if used > STEP:
                        used -= len(token.removesuffix(self.v.suffix))
                        break
                    yield token
                held = held[used:]
        yield from self.merged(held)

    def _symbols(self, word: str) -> Iterator[str]:
        letters, raw = self.v.letters, word.encode()
        for byte in memoryview(raw)[:-1]:
            yield letters[byte]
        yield letters[raw[-1]] + self.v.suffix

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of a piece that is merged for itself, such as a word without its comma."""
        return array("I", [self.v.ids[token] for token in self.stream(self._symbols(piece))]).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a run without white space."""
        return b"".join([self.known_pieces[piece[0]] for piece in self.v.pieces.finditer(chunk)])

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of a text, in parts."""
        for k, part in enumerate(self.special.split(text) if self.special else [text]):
            if k % 2:
                yield array("I", [self.v.special[part]]).tobytes()
                continue
            if not part.isascii():
                # Lower case letter by letter: a final sigma isn't special.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            chunks = _SPLIT.findall(part) if _SEPARATORS.search(part) else part.split()
            yield b"".join(map(self.known.__getitem__, chunks))


class _Known(dict):
    """Encoded words.  Once it holds CACHED_WORDS, it starts anew, but takes over those of
    the last ones that are still in use; long words are never kept."""

    def __init__(self, make):
        self.make, self.last = make, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.last.get(word)
        if ids is None:
            ids = self.make(word)
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.last = dict(self)
                self.clear()
            self[word] = ids
        return ids


class Decoder:
    """Turns token ids into text with an incremental UTF-8 decoder.

    Without a decoder of its own, a vocabulary file's tokens are written as they
    stand, with a space between them; ``raw`` gives the text's bytes instead, a
    space for each word end.
    """

    def __init__(self, vocabulary: Vocabulary, raw: bool = False):
        code = {letter: byte for byte, letter in enumerate(vocabulary.letters)}
        special = {*vocabulary.special.values()}
        self.pieces, self.between = {}, b"" if raw else b" "
        for i, token in vocabulary.tokens.items():
            if raw and i not in special:
                body = token.removesuffix(vocabulary.suffix)
                self.pieces[i] = bytes(map(code.__getitem__, body)) + b" " * (body != token)
            else:
                self.pieces[i] = token.encode()

    def decode(self, parts: Iterable[bytes]) -> Iterator[str]:
        machine, begun = codecs.getincrementaldecoder("utf-8")("replace"), False
        for part in parts:
            if part:
                joined = self.between.join(map(self.pieces.__getitem__, memoryview(part).cast("I")))
                yield machine.decode(self.between + joined if begun else joined)
                begun = True
        yield machine.decode(b"", True)


@lru_cache(maxsize=2)
def _coder(name: str) -> tuple[Encoder, Decoder]:
    vocabulary = Vocabulary(SparkFiles.get(name))
    return Encoder(vocabulary), Decoder(vocabulary)


def encode_texts(documents: DataFrame, vocabulary_path: str, with_ids: bool = True) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): ``n_tokens``, ``ids`` (binary,
    little-endian 32-bit; left out unless ``with_ids``) and the SHA-256 digests of
    the ids and of the decoded text.

    Null and empty texts have no tokens.  Repeated rows are encoded each for
    itself; other columns are ignored.  The vocabulary file is sent to the
    executors by Spark.
    """
    documents.sparkSession.sparkContext.addFile(vocabulary_path)
    name = vocabulary_path.rsplit("/", 1)[-1]
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _coder(name)
        for batch in slices(batches):
            rows = []
            for text in batch.column("text"):
                ids = [*encoder.encode(text.as_py() or "")]
                digest, decoded, count = hashlib.sha256(), hashlib.sha256(), 0
                for part in ids:
                    digest.update(part)
                    count += len(part) // 4
                for part in decoder.decode(ids):
                    decoded.update(part.encode())
                rows.append((count, digest.hexdigest(), decoded.hexdigest(), *[b"".join(ids)] * with_ids))
            columns = [pa.array(x) for x in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], schema=_ARROW if with_ids else _DIGESTS)

    return documents.select("doc_id", "text").mapInArrow(encode, schema)


_DIGESTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
_ARROW = _DIGESTS.append(pa.field("ids", pa.binary()))


def token_digests(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of every document, encoded and decoded."""
    return encode_texts(read_table(spark, folder, "documents"), vocabulary_path or default_vocabulary(), with_ids=False)


def encoded(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, ready for training."""
    return encode_texts(documents, default_vocabulary())


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
