"""File-name functions of the daily files job: basenames, dates, output names, URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two date patterns of the daily job, tried in this order on the basename.
DATE_PATTERN_3IMERG = r"3IMERG\.([0-9]{8})"
DATE_PATTERN_DOTTED = r"([0-9]{4})\.([0-9]{2})\.([0-9]{2})"
OUTPUT_PREFIX = "3IMERG."
ACCEPTED_SCHEMES = ("s3", "file")


def file_name(path: Column) -> Column:
    """Text after the last ``/``, unchanged; the whole path when it has none."""
    return F.substring_index(path, "/", -1)


def has_suffix(path: Column, suffix: str) -> Column:
    """Case-sensitive suffix test with no dot implied; an empty suffix keeps everything."""
    if not suffix:
        return F.lit(True)
    return path.endswith(suffix)


def date_key(name: Column) -> Column:
    """Eight date digits: leftmost ``3IMERG.YYYYMMDD``, else leftmost ``YYYY.MM.DD`` with dots removed."""
    first = F.nullif(F.regexp_extract(name, DATE_PATTERN_3IMERG, 1), F.lit(""))
    dotted = F.nullif(F.regexp_replace(F.regexp_extract(name, DATE_PATTERN_DOTTED, 0), r"\.", ""), F.lit(""))
    return F.coalesce(first, dotted)


def date_pattern(name: Column) -> Column:
    """Which pattern gave the date: ``3IMERG``, ``dotted`` or NULL."""
    return (
        F.when(name.rlike(DATE_PATTERN_3IMERG), F.lit("3IMERG"))
        .when(name.rlike(DATE_PATTERN_DOTTED), F.lit("dotted"))
    )


def acquired(key: Column) -> Column:
    """The date key read as a calendar day; NULL for impossible days such as month 13."""
    return F.try_to_date(key, "yyyyMMdd")


def path_hash(path: Column) -> Column:
    """Eight lower-case hex characters fixed by the full source path."""
    return F.substring(F.md5(path), 1, 8)


def output_stem(data_name: str, key: Column) -> Column:
    """``<data_name>-3IMERG.<date_key>``, without the dash when the data name is empty."""
    stem = F.concat(F.lit(OUTPUT_PREFIX), key)
    if data_name:
        return F.concat(F.lit(data_name + "-"), stem)
    return stem


def output_file_name(data_name: str, key: Column, path: Column) -> Column:
    """Stable output name: stem, path hash, ``.tif``; reruns and retries reuse it."""
    return F.concat(output_stem(data_name, key), path_hash(path), F.lit(".tif"))


def uri_scheme(uri: Column) -> Column:
    """Lower-case URI scheme, NULL for a bare path."""
    return F.nullif(F.lower(F.regexp_extract(uri, r"^([A-Za-z][A-Za-z0-9+.\-]*)://", 1)), F.lit(""))


def checked_scheme(uri: Column) -> Column:
    """The scheme, raising for anything other than s3, file or a bare path."""
    scheme = uri_scheme(uri)
    return F.when(
        scheme.isNotNull() & ~scheme.isin(*ACCEPTED_SCHEMES),
        F.raise_error(F.concat(F.lit("unsupported URI scheme in "), uri)),
    ).otherwise(scheme)


def uri_bucket(uri: Column) -> Column:
    """The host part of a URI; NULL for a bare path."""
    return F.when(uri_scheme(uri).isNotNull(), F.regexp_extract(uri, r"^[^:]+://([^/]*)", 1))


def uri_key(uri: Column) -> Column:
    """The path after the host without its leading ``/``; the path itself when bare."""
    return F.when(
        uri_scheme(uri).isNotNull(), F.regexp_replace(F.regexp_extract(uri, r"^[^:]+://[^/]*(.*)$", 1), r"^/+", "")
    ).otherwise(uri)


def join_uri(folder: Column, name: Column) -> Column:
    """Folder and name joined with exactly one ``/``."""
    return F.concat(F.regexp_replace(folder, r"/+$", ""), F.lit("/"), F.regexp_replace(name, r"^/+", ""))


def split_uri(uri: str) -> tuple[str | None, str | None, str]:
    """Python twin of the column functions, for writers: (scheme, bucket, key)."""
    if "://" in uri:
        scheme, rest = uri.split("://", 1)
        scheme = scheme.lower()
        if scheme not in ACCEPTED_SCHEMES:
            raise ValueError(f"unsupported URI scheme in {uri}")
        bucket, _, key = rest.partition("/")
        return scheme, bucket, key.lstrip("/")
    return None, None, uri
