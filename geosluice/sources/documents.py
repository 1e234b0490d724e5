"""SQL expression builders for decoding file bytes as text and strictly parsing XML."""

from __future__ import annotations

from geosluice.functions.sql import let

_XML_PROLOG = r"\A\x{FEFF}?(?:<\?xml[^>]*>)?(?:\s*<!DOCTYPE[^>\[]*>)?"
_OTHER_ENCODING = r"(?i)\A<\?xml[^>]*encoding\s*=\s*.(?!utf-?8\W)([\w.-]++)"
# Matches complete code units and surrogate pairs in either byte order. Decoding anything else would fail the job.
_UTF_16_AS_HEX = r"\A(?:FFFE(?:..D[89AB]..D[C-F]|..(?!D[89A-F])..)*+|FEFF(?:D[89AB]..D[C-F]..|(?!D[89A-F])....)*+)\z"


def utf8_text(data: str) -> str:
    """Decode UTF-8 bytes and strip any byte order mark. Invalid UTF-8 yields null."""
    without_bom = f"if(substr({data}, 1, 3) = X'EFBBBF', substr({data}, 4), {data})"
    return f"try_validate_utf8(string({without_bom}))"


def _in_declared_encoding(data: str) -> str:
    """Decode XML bytes using their declared encoding. An unknown encoding or invalid bytes yield null.

    Spark's ``decode`` supports few encodings and fails the job on an invalid byte. Java's
    ``URLDecoder`` supports every JVM charset and substitutes a replacement character instead.
    """
    encoding_expr = f"regexp_extract(decode(substr({data}, 1, 200), 'ISO-8859-1'), r'{_OTHER_ENCODING}')"
    decoded_expr = f"try_reflect('java.net.URLDecoder', 'decode', regexp_replace(hex({data}), '..', '%$0'), encoding)"
    validated_expr = let(
        "decoded", decoded_expr, r"if(contains(decoded, '\uFFFD'), NULL, decoded)"
    )
    return let(
        "encoding",
        encoding_expr,
        f"if(encoding != '', {validated_expr}, {utf8_text(data)})",
    )


def parse_xml(data: str, root_tag: str, fields: str) -> str:
    """Parse XML into a struct of ``fields``, or null if it is malformed or its root is not ``root_tag``.

    ``from_xml`` ignores the root element's name and any trailing content. Parsing the document
    inside a wrapper element allows both to be validated.
    """
    text_expr = f"""CASE
        WHEN substr({data}, 1, 2) IN (X'FFFE', X'FEFF') AND hex({data}) RLIKE r'{_UTF_16_AS_HEX}'
            THEN decode({data}, 'UTF-16')
        ELSE {_in_declared_encoding(data)} END"""
    wrapped_expr = f"'<wrapper>' || regexp_replace({text_expr}, r'{_XML_PROLOG}', '') || '</wrapper>'"
    schema = f"{root_tag} array<struct<{fields}>>, _VALUE array<string>, errors string"
    options = (
        "map('ignoreSurroundingSpaces', 'false', 'columnNameOfCorruptRecord', 'errors')"
    )
    return let(
        "parsed",
        f"from_xml({wrapped_expr}, '{schema}', {options})",
        f"if(parsed.errors IS NULL AND parsed._VALUE IS NULL AND size(parsed.{root_tag}) = 1,"
        f" parsed.{root_tag}[0], NULL)",
    )


def xml_number(text: str) -> str:
    """Cast text to a finite double, or null. The XML reader's own cast would parse ``1,5`` as 15."""
    return let(
        "number",
        f"try_cast({text} AS double)",
        "if(abs(number) < double('inf'), number, NULL)",
    )


def children(elements: str) -> str:
    """Default repeated child elements to an empty array; the XML reader returns null if there are none."""
    return f"coalesce({elements}, array())"
