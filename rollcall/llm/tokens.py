"""Token ids of a corpus as flat binary files with 64-bit document offsets.

Layout of an output folder, one pair of files for each range of documents:

- ``*.ids``: the token ids of all its documents one after another, as
  little-endian unsigned integers of 2 bytes (4 for vocabularies beyond
  65,536);
- ``*.docs``: two little-endian signed 64-bit integers for each document, its
  id (the smallest 64-bit integer stands for NULL) and the offset in the
  ``*.ids`` file at which its ids end.

Documents stand in ascending id order.  A file's base, the number of ids in
all files before it, is a prefix sum over the files' totals, so every task
writes on its own.  Tasks write under names of their own attempt and only
files of successful tasks are listed, so a lost executor leaves no damage.

NULL text is empty and still has its end id; repeated rows are written once
each; an empty table gives no files and an empty result.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import string
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import id_and_text, new_folder, table
from rollcall.llm.files import open_store

#: The production vocabulary in the tokenizer folder, and the id that ends each document.
VOCABULARY, END_ID = "word_bpe_49k.json", 1
NULL_ID = np.iinfo("<i8").min
#: Ids that one reading task takes at a time, in documents of mean length.
READ_IDS = 20_000_000


class _KnownWords(dict):
    """Packed ids of the words met so far.

    When ``limit`` words are held they become the old ones and a new table
    begins.  Old words that occur again move over, so common words stay.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int):
        super().__init__({"": b""})
        self.encode, self.limit, self.old = encode, limit, {}

    def __missing__(self, word: str) -> bytes:
        packed = self.old.get(word)
        if packed is None:
            packed = self.encode(word)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
            self[""] = b""
        self[word] = packed
        return packed


class Encoder:
    """Whole texts to packed ids with a public vocabulary.

    Vocabularies that drop white space and mark word ends encode each word by
    itself, so the ids of words already met are looked up.  Words of Latin
    letters go straight to the vocabulary's merge rules, without the steps
    that find words in a text.  Other vocabularies encode text by text.
    """

    def __init__(self, path: str, cache_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if max(self.tokenizer.get_vocab(with_added_tokens=True).values()) < 65_536 else "<u4")
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        self.by_word = bool(suffix) and self._ids(" a\nb ") == self._ids("a") + self._ids("b")
        self.cache = _KnownWords(self._word, cache_words)
        self.merged = self.tokenizer.model.tokenize
        self.letters = {}
        for letter in map(chr, range(ord("A"), ord("ɐ"))):
            # Each letter as the merge rules see it, if it stays one whatever stands beside it.
            if letter.isalpha() and self.by_word and self._seen_as(f"a{letter}a") == f"a{self._seen_as(letter)}a":
                self.letters[ord(letter)] = self._seen_as(letter)
        self.lowers = all(self.letters.get(ord(c)) == c.lower() for c in string.ascii_letters)
        self.tail = functools.lru_cache(10_000)(self._tail)

    def _tail(self, marks: str) -> bytes | None:
        """The packed ids of punctuation after a letter, or None if the letter's ids depend on it."""
        letter, both = self._packed("a"), self._packed("a" + marks)
        return both[len(letter):] if both == letter + self._packed(marks) else None

    def _seen_as(self, word: str) -> str | None:
        """The word after the vocabulary's normalisation, or None if it is split."""
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))
        return pieces[0][0] if len(pieces) == 1 else None

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _packed(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype).tobytes()

    def _word(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        tail = self.tail(word[len(stem):]) if len(stem) < len(word) else b""
        if tail is None or not stem.isalpha():
            return self._packed(word)
        if self.lowers and stem.isascii():
            stem = stem.lower()
        elif self.letters.keys() >= set(map(ord, stem)):
            stem = stem.translate(self.letters)
        else:
            return self._packed(word)
        ids = [token.id for token in self.merged(stem)]
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes() + tail

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The packed ids of each text, without an end id."""
        for text in texts:
            if self.by_word:
                # Parts of a very long text end at a space, so no word is cut.
                yield b"".join(b"".join(map(self.cache.__getitem__, words)) for words in _word_lists(text))
            else:
                yield self._packed(text)


def _word_lists(text: str, part: int = 1_000_000) -> Iterator[list[str]]:
    start = 0
    while start < len(text):
        end = text.find(" ", start + part)
        end = len(text) if end < 0 else end
        yield text[start:end].replace("\n", " ").split(" ")
        start = end + 1


@functools.lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """The encoder of this Python worker, which keeps the words it has met from task to task."""
    return Encoder(path)


def tokenizer_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens`` with the end id counted, for every row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary)
        size = encoder.dtype.itemsize
        for batch in batches:
            lengths = [len(x) // size + 1 for x in encoder.encode(x.as_py() for x in batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])

    return id_and_text(docs, id_col, text_col).mapInArrow(count, "doc_id long, n_tokens long")


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token files of ``docs`` and return their list in document order.

    Columns: ``file`` (URI without suffix), ``item_bytes``, ``n_docs``, ``n_ids``, ``base``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder, store, n_docs, n_ids = None, None, 0, 0
        file = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:12]}"
        for batch in batches:
            if encoder is None:
                encoder = encoder_for(vocabulary)
                store, path = open_store(file)
                store.create_dir(os.path.dirname(path), recursive=True)
                ids_out, docs_out = store.open_output_stream(path + ".ids"), store.open_output_stream(path + ".docs")
                end = np.array([end_id], encoder.dtype).tobytes()
            index = np.empty((len(batch), 2), "<i8")
            for i, packed in enumerate(encoder.encode(x.as_py() for x in batch["text"])):
                ids_out.write(packed + end)
                n_ids += len(packed) // encoder.dtype.itemsize + 1
                index[i, 1] = n_ids
            index[:, 0] = batch["doc_id"].fill_null(NULL_ID).to_numpy(zero_copy_only=False)
            docs_out.write(index.tobytes())
            n_docs += len(batch)
        if encoder is not None:
            ids_out.close()
            docs_out.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": file, "item_bytes": encoder.dtype.itemsize,
                                               "n_docs": n_docs, "n_ids": n_ids}])

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "part long, file string, item_bytes long, n_docs long, n_ids long").collect()
    files.sort(key=lambda r: r["part"])
    bases = itertools.accumulate((r["n_ids"] for r in files), initial=0)
    rows = [(r["file"], r["item_bytes"], r["n_docs"], r["n_ids"], base) for r, base in zip(files, bases)]
    return docs.sparkSession.createDataFrame(
        rows, "file string, item_bytes long, n_docs long, n_ids long, base long")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read through memory maps.

    ``ids_crc32`` is the checksum of the ids as 4-byte integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, path = open_store(row["file"])
            opened = pa.memory_map if store.type_name == "local" else store.open_input_file
            with opened(path + ".docs") as docs, opened(path + ".ids") as ids:
                first, last = row["first"], min(row["last"], row["n_docs"])
                docs.seek(16 * max(first - 1, 0))
                index = np.frombuffer(docs.read_buffer(16 * (last - max(first - 1, 0))), "<i8").reshape(-1, 2)
                ends = index[:, 1] if first else np.concatenate([[0], index[:, 1]])
                doc_ids = index[:, 0][1 if first else 0:]
                sums = []
                for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
                    ids.seek(start * row["item_bytes"])
                    packed = ids.read_buffer((end - start) * row["item_bytes"])
                    sums.append(zlib.crc32(np.frombuffer(packed, f"<u{row['item_bytes']}").astype("<u4")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == NULL_ID), pa.array(ends[:-1] + row["base"]),
                     pa.array(np.diff(ends)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    step = F.greatest(F.lit(1), F.least(F.lit(10_000), (F.lit(READ_IDS) * F.col("n_docs") / F.col("n_ids")))).cast("long")
    tasks = files.withColumn("step", step).withColumn(
        "first", F.explode(F.expr("sequence(0, n_docs - 1, step)"))).withColumn("last", F.col("first") + F.col("step"))
    tasks = tasks.drop("step", "n_ids")
    return tasks.repartition(max(1, tasks.count()), "file", "first").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files, and each document's place and checksum read back."""
    files = write_token_files(table(spark, tables_dir, "documents"), new_folder(spark, "tokens"), tokenizer_path())
    return read_token_files(files)
