"""Review texts cleaned, normalised and measured by the batch.

Follows the rules of ``reviewscope.functions.text`` to the letter. Those are column
expressions for titles and other short fields; on whole reviews their regular expressions,
tried at each character, take several times as long as Python's own string methods.
The texts of a batch are joined for that, one a line, as a cleaned text has no line feed.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewscope.functions.text import _KEPT

# Texts are cleaned in tasks; ship the code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_URL = re.compile(b"http[^ \t-\r]+")
_KEPT_BYTES = bytes(byte if chr(byte) in f"{_KEPT}\n" else ord(" ") for byte in range(256))

PARSED_TEXT = "struct<text: string, clean: string, length: int, words: int>"


def cleaned(text: str) -> str:
    """Every run of Unicode white space to one space, trimmed."""
    if "  " in text or not text.isprintable():  # no white space but the space is printable
        text = _SPACE_RUN.sub(" ", text)
    return text.strip(" ")


def normalized(texts: list[str]) -> list[bytes]:
    """Cleaned texts in lower case, of a-z, 0-9 and apostrophe and single spaces, without URLs."""
    lines = "\n".join([text if text.isascii() else text.lower() for text in texts]).encode().lower()
    if b"http" in lines:
        lines = _URL.sub(b" ", lines)
    kept = np.frombuffer(lines.translate(_KEPT_BYTES) + b"\n", np.uint8)
    # A space stays before a word only.
    stays = kept[:-1] != ord(" ")
    stays |= kept[1:] > ord(" ")
    return kept[:-1][stays].tobytes().replace(b"\n ", b"\n").lstrip(b" ").split(b"\n") if texts else []


def parse_texts(raw: pa.Array) -> pa.Array:
    """Cleaned text, normalised text, length and word count of each text; null counts as empty."""
    texts = [cleaned((text or b"").decode(errors="replace")) for text in raw.cast(pa.binary()).to_pylist()]
    clean = pa.array(normalized(texts), pa.binary()).cast(pa.string())
    words = pc.add(pc.count_substring(clean, " "), pc.not_equal(clean, "").cast(pa.int32()))
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), clean, pa.array(map(len, texts), pa.int32()), words],
                                      ["text", "clean", "length", "words"])


def split_words(texts: pa.Array, word_bytes: bytes) -> pa.Array:
    """The words of each text in lower case; ``word_bytes`` translates all that ends a word to a space.

    For ASCII texts, or where all other characters end a word. Null counts as empty.
    """
    texts = texts.cast(pa.binary()).fill_null(b"")
    if not pc.all(pc.string_is_ascii(texts.cast(pa.string(), safe=False)), min_count=0).as_py():
        texts = pa.array([text.decode(errors="replace").lower().encode() for text in texts.to_pylist()], pa.binary())
    _, offsets, data = texts.buffers()
    data = (data.to_pybytes() if data else b"").lower().translate(word_bytes)
    return pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(data), offset=texts.offset))


def parsed_text(raw: Column) -> Column:
    """A struct of cleaned ``text``, normalised ``clean`` text, ``length`` and number of ``words``."""
    @F.arrow_udf(PARSED_TEXT)
    def parse(texts: pa.Array) -> pa.Array:
        return parse_texts(texts)

    # A filter on the result would otherwise run the function once more, for itself.
    return parse.asNondeterministic()(raw)
