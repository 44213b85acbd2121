"""Records of whole CSV files held as text, one file a row.

Records and fields are cut by expressions, so files are parsed where they are
read, without a shuffle, and a malformed record never costs the rest of its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quoted parts may hold line ends and commas. Possessive repeats keep long fields off the stack.
_RECORD = r'(?:"[^"]*+"|[^"\n]++)++'
_FIELD = r',((?:"[^"]*+")++(?=,|\z)|[^,]*+)'


def _value(field: Column) -> Column:
    """A field's text without its quotes; NULL for an empty field, but not for a quoted one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).when(field != "", field)


def csv_records(files: DataFrame, content_col: str = "content") -> DataFrame:
    """``files`` with ``record`` and ``fields`` in place of the content, one row per record after the header.

    Lines end in ``\\n`` or ``\\r\\n`` and blank ones are skipped. NULL and empty files have no records.
    """
    lines = F.transform(F.regexp_extract_all(content_col, F.lit(_RECORD), F.lit(0)),
                        lambda r: F.regexp_replace(r, r"\r\z", ""))
    records = F.filter(lines, lambda r: r != "")
    others = [c for c in files.columns if c != content_col]
    rows = files.select(*others, F.explode(F.slice(records, 2, F.greatest(F.size(records), F.lit(1)))).alias("record"))
    fields = F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(_FIELD), F.lit(1))
    return rows.select(*others, "record", F.transform(fields, _value).alias("fields"))
