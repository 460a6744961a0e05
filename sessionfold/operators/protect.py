"""Field protection over JSON values: by name at any depth, and flat columns.

Named fields are matched case-sensitively at every depth, through objects
and arrays. A matched non-null value is replaced whole by the ciphertext of
its text (an object becomes one ciphertext of its compact JSON). Every
string, number or boolean element of any array is processed too, named or
not, because array elements carry no name to decide by and leaving them out
would expose them. Nulls stay null; objects inside arrays are walked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionfold.functions import crypto
from sessionfold.functions.jsonvals import OBJECT_MAP, kind, value_text
from sessionfold.functions.nested import change_named

# Field names the quote job protects by default.
QUOTE_PII_FIELDS = [
    "names", "parternalLastName", "maternalLastName", "documentNumber", "email", "cellPhone",
]


def check_field_names(names: Sequence[str]) -> list[str]:
    """Names must be non-blank and hold no list separator (',' or '|')."""
    out = []
    for n in names:
        if n is None or not n.strip():
            raise ValueError("protected field names must not be blank")
        if "," in n or "|" in n:
            raise ValueError(f"protected field name {n!r} holds a list separator")
        out.append(n)
    return out


def protect_value(value: Column, names: Sequence[str], cipher: crypto.Cipher) -> Column:
    """Struct ``(json, n, lost)``: the JSON text of a value with the named fields
    encrypted at any depth, and how many values were encrypted."""
    return change_named(value, check_field_names(names), lambda text: crypto.encrypt_text(text, cipher))


def protect_fields(df: DataFrame, fields: Sequence[str], names: Sequence[str], cipher: crypto.Cipher) -> DataFrame:
    """``df`` with its variant columns ``fields`` protected.

    A named one is encrypted whole, any other is walked. Most values are
    scalars, which need no walk; one walk covers all containers of the row.
    """
    names = check_field_names(names)
    others = [f for f in fields if f not in names]
    containers = [F.when(kind(F.col(f"`{f}`")).isin("object", "array"), F.col(f"`{f}`")) for f in others]
    nested = F.map_from_arrays(F.array(*[F.lit(f) for f in others]), F.array(*containers)) if others else F.lit(None).cast(OBJECT_MAP)
    df = df.withColumn("_nested", nested)
    walked = F.parse_json(protect_value(F.to_variant_object("_nested"), names, cipher)["json"]).cast(OBJECT_MAP)
    df = df.withColumn("_walked", F.when(F.exists(F.map_values("_nested"), lambda v: v.isNotNull()), walked))

    def protected(f: str) -> Column:
        value = F.col(f"`{f}`")
        if f in names:
            # Never the value itself where encryption gives null.
            return F.when(F.is_variant_null(value), value).otherwise(crypto.encrypt_text(value_text(value), cipher).cast("variant"))
        return F.when(F.col("_nested").getItem(f).isNotNull(), F.col("_walked").getItem(f)).otherwise(value)

    return df.withColumns({f: protected(f) for f in fields}).drop("_nested", "_walked")
