"""Extract plain text and links from compressed HTML.

Spark has no built-in zlib decompression or HTML entity decoding, so those steps run as Python Arrow UDFs.
"""

import html
import re
import zlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
)
from pyspark.sql.types import StringType, StructType

# Patterns for tags, links and whitespace. Script and style contents are not tags, so they are preserved.
TAG_PATTERN = "<[^<]+?>"
LINK_PATTERN = r'<a\s(?:[^<>]*\s)?href="([^"]+)"'
WHITE_SPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+"

# Python refuses to parse integers with thousands of digits. Truncating to eight significant digits
# is safe because such a value is already outside the Unicode range.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_DECOMPRESSED_SCHEMA = (
    StructType().add("outcome", StringType()).add("html", StringType())
)


def _decompress_blob(blob: bytes | None) -> tuple[str, str | None]:
    if not blob:
        return "no_blob", None
    try:
        return "ok", str(zlib.decompress(blob), "utf-8")
    except zlib.error:
        return "bad_stream", None
    except UnicodeDecodeError:
        return "bad_encoding", None


def _decompress_batch(blobs: pa.Array) -> pa.StructArray:
    struct_type = pa.struct([("outcome", pa.string()), ("html", pa.string())])
    return pa.array(map(_decompress_blob, blobs.to_pylist()), struct_type)


def unescape(text: str) -> str:
    """Decode HTML character references. References to noncharacters and most control characters are removed."""
    return html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _unescape_batch(texts: pa.Array) -> list[str | None]:
    return [text and unescape(text) for text in texts.to_pylist()]


@arrow_udf(_DECOMPRESSED_SCHEMA)
def inflate(blobs: pa.Array) -> pa.Array:
    """Decompress zlib-compressed UTF-8 blobs into ``struct<outcome, html>``.

    ``outcome`` is ``ok``, ``no_blob``, ``bad_stream`` or ``bad_encoding``; ``html`` is null unless it is ``ok``.
    """
    return _decompress_batch(blobs)


def strip_tags(markup: Column) -> Column:
    """Replace each HTML tag with a single space."""
    return regexp_replace(markup, TAG_PATTERN, " ")


@arrow_udf(StringType())
def decode_entities(texts: pa.Array) -> pa.Array:
    """Decode named and numeric HTML entities in a single, non-recursive pass."""
    return pa.array(_unescape_batch(texts), pa.string())


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, WHITE_SPACE_PATTERN, " "))


@arrow_udf(StringType())
def plain_text(blobs: pa.Array) -> pa.Array:
    """Extract plain text from compressed HTML, returning null for missing or corrupt blobs.

    Equivalent to applying the four functions above in order, but with only one JVM-to-Python round trip.
    """
    stripped = pc.replace_substring_regex(
        _decompress_batch(blobs).field("html"), TAG_PATTERN, " "
    )
    return pa.array(
        [text and " ".join(text.split()) for text in _unescape_batch(stripped)],
        pa.string(),
    )


def extract_link_urls(markup: Column) -> Column:
    """Extract all anchor URLs from ``markup`` in document order, including duplicates."""
    urls = regexp_extract_all(markup, lit(LINK_PATTERN), 1)
    return transform(urls, lambda url: replace(url, lit("&amp;"), lit("&")))
