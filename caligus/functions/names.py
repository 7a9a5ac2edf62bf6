"""Name, IRI, checksum and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# owner / 8 ASCII digits / lower-case hyphenated UUID / file, with owner and file free of '/'.
OBJECT_KEY_PATTERN = (r"^([^/]+)/([0-9]{8})/"
                      r"([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})/([^/]+)$")
INDEX_FILE = ".index"


def is_object_key(name: Column) -> Column:
    return F.coalesce(name.rlike(OBJECT_KEY_PATTERN), F.lit(False))


def key_part(name: Column, i: int) -> Column:
    """Part i (1 owner, 2 day, 3 uuid, 4 file) of a valid object name."""
    return F.regexp_extract(name, OBJECT_KEY_PATTERN, i)


def content_md5(content: Column) -> Column:
    """Base64 of the raw 16-byte MD5 digest of the UTF-8 bytes."""
    return F.base64(F.unhex(F.md5(content)))


def local_name(iri: Column) -> Column:
    """Trim '/' at both ends and keep the part after the last '/'; '#' is not a separator."""
    return F.substring_index(F.regexp_replace(iri, r"^/+|/+$", ""), "/", -1)


# A URI with a scheme, or with an authority, query or fragment, is not a bare path.
_HAS_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def resource_name(uri: Column) -> Column:
    """Bare paths unchanged; other URIs to the last segment of their path ('' for no path)."""
    bare = ~uri.rlike(_HAS_SCHEME) & ~uri.startswith("//") & ~uri.contains("?") & ~uri.contains("#")
    no_scheme = F.regexp_replace(uri, _HAS_SCHEME, "")
    no_authority = F.when(no_scheme.startswith("//"), F.regexp_replace(no_scheme, r"^//[^/?#]*", "")).otherwise(no_scheme)
    path = F.regexp_replace(no_authority, r"[?#].*$", "")
    return F.when(uri.isNull(), F.lit(None)).when(bare, uri).otherwise(local_name(path))


def normalise_separators(name: Column) -> Column:
    """Every '-' and every '%20' to '_'."""
    return F.regexp_replace(name, r"-|%20", "_")


def normalise_dots(name: Column) -> Column:
    return F.regexp_replace(name, r"\.", "_")


def uncase(name: Column) -> Column:
    """Snake case of the part after the last '.': SimpleConsumer -> simple_consumer, HTTPServer -> http_server."""
    last = F.substring_index(name, ".", -1)
    step1 = F.regexp_replace(last, r"([A-Z]+)([A-Z][a-z])", "$1_$2")
    step2 = F.regexp_replace(step1, r"([a-z0-9])([A-Z])", "$1_$2")
    return F.lower(step2)


def format_time(seconds: Column, zone: str, session_zone: str) -> Column:
    """Unix seconds as e.g. 'Monday, 1 January 2024, 09:05 (GMT)' in ``zone``; the label is GMT at
    offset zero, otherwise GMT with the signed offset such as 'GMT+01:00'."""
    wall = F.timestamp_seconds(seconds).cast("timestamp_ntz")
    utc = F.convert_timezone(F.lit(session_zone), F.lit("UTC"), wall)
    local = F.convert_timezone(F.lit(session_zone), F.lit(zone), wall)
    offset = F.timestamp_diff("MINUTE", utc, local)
    hours = F.lpad((F.abs(offset) / 60).cast("int").cast("string"), 2, "0")
    mins = F.lpad((F.abs(offset) % 60).cast("int").cast("string"), 2, "0")
    label = F.when(offset == 0, F.lit("GMT")).otherwise(
        F.concat(F.lit("GMT"), F.when(offset < 0, F.lit("-")).otherwise(F.lit("+")), hours, F.lit(":"), mins))
    text = F.concat(F.date_format(local, "EEEE, d MMMM yyyy, HH:mm"), F.lit(" ("), label, F.lit(")"))
    return F.when(seconds.isNotNull(), text)
