"""Column expressions that extract the host and visible text of a raw web page."""

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from kithstar.llm.columns import let

# HTML elements that start a new line.
_BLOCK_ELEMENTS = (
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h[1-6] "
    "head header hr li main nav ol p pre section table td th title tr ul"
).split()
_NAMED_CODE_POINTS = ",".join(
    f"{name}:{point}" for name, point in name2codepoint.items()
)

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/\\?#]*@)?(\[[^\]]*\]|[^/\\?#:\s]*(?<!\.))"
_INVISIBLE_CONTENT = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
# Quoted attribute values may contain angle brackets. A tag with unbalanced quotes or hundreds of
# attributes ends at its first closing bracket; the limit keeps matching linear on malformed HTML.
_TAG_END = (
    r"""(?:[^<>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^<>="]*+){0,200}+>|[^<>]*+>)"""
)
_BLOCK_TAG = rf"</?(?i:{'|'.join(_BLOCK_ELEMENTS)})(?=[\s/>]){_TAG_END}\s*+"
_ANY_TAG = rf"<[A-Za-z/!?]{_TAG_END}"
_CHAR_REFERENCE = r"^(#[xX]\p{XDigit}{1,6}|#\d{1,7}|\w{2,8});"


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without user info or port, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Strip HTML markup, putting each block element on its own line. Null input returns null."""
    text = F.regexp_replace(html, _INVISIBLE_CONTENT, "")
    text = F.regexp_replace(text, f"{_BLOCK_TAG}(?:{_BLOCK_TAG})*+", "\n")
    text = F.regexp_replace(text, _ANY_TAG, "")
    decoded = F.transform(
        F.split(text, "&"),
        lambda part, i: F.when(i > 0, _decode_leading_reference(part)).otherwise(part),
    )
    return F.array_join(decoded, "")


def _decode_leading_reference(part: Column) -> Column:
    """Decode the leading character reference, or restore the ampersand if there is no valid one."""

    def decode_entity(name: Column) -> Column:
        digits = F.coalesce(
            F.when(
                F.lower(name).startswith("#x"), F.conv(F.substr(name, F.lit(3)), 16, 10)
            ),
            F.when(name.startswith("#"), F.substr(name, F.lit(2))),
            F.try_element_at(
                F.str_to_map(F.lit(f"apos:39,{_NAMED_CODE_POINTS}")), name
            ),
        )
        return F.concat(
            let(digits.cast("int"), _decode_code_point),
            F.substr(part, F.length(name) + 2),
        )

    name = F.regexp_extract(F.left(part, F.lit(10)), _CHAR_REFERENCE, 1)
    return F.coalesce(let(name, decode_entity), F.concat(F.lit("&"), part))


def _decode_code_point(point: Column) -> Column:
    is_valid = point.between(1, 0x10FFFF) & ~point.between(0xD800, 0xDFFF)
    return F.when(is_valid, F.decode(F.unhex(F.lpad(F.hex(point), 8, "0")), "UTF-32"))
