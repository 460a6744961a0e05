import pytest
from pyspark.sql import functions as F

from sessionfold.functions import crypto

# Test-only key and IV (not secrets).
CIPHER = crypto.Cipher("0123456789abcdef", "fedcba9876543210")
LATIN = crypto.Cipher("0123456789abcdef", "fedcba9876543210", charset="ISO-8859-1")


def _enc(spark, texts, cipher=CIPHER):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.c for r in df.select("i", crypto.encrypt_text(F.col("t"), cipher).alias("c")).orderBy("i").collect()]


def test_known_vectors(spark):
    assert _enc(spark, ["ana@example.com", "Ana", "12345", "True", "ñandú", None]) == [
        "1gFadt8qTv/jNPlYMuL46Q==", "NEgFwGfhSFZvUOpd8096/A==", "pB1ikjt3Cgheq9DJoQdAoQ==",
        "fuwQyIMeSvYmf31JD6HzHA==", "8ZPAxE1JU/P9BHrx7o2xmA==", None,
    ]
    assert _enc(spark, ["ñandú"], LATIN) == ["TdepT6wpiHcyr2OBFKF0yw=="]


@pytest.mark.parametrize("n", [0, 1, 15, 16, 47, 48, 57, 58, 100, 5000])
def test_length_and_no_line_breaks(spark, n):
    ct = _enc(spark, ["a" * n])[0]
    assert len(ct) == crypto.ciphertext_length(n)
    assert "\n" not in ct and "\r" not in ct


def test_strict_and_lenient_decrypt(spark):
    good = _enc(spark, ["hello world, a longer text " * 3])[0]
    wrapped = good[:20] + "\r\n" + good[20:]
    rows = [(good,), (wrapped,), ("AAAAAAAAAAAAAAAAAAAAAA==",), ("not base64!",), ("YWJj",), (None,)]
    df = spark.createDataFrame(rows, "c string")
    out = df.select(
        crypto.decrypt_text(F.col("c"), CIPHER).alias("p"), crypto.decrypt_lenient(F.col("c"), CIPHER).alias("l")
    ).collect()
    plain = "hello world, a longer text " * 3
    assert out[0].p == plain and out[1].p == plain
    assert out[0].l.padded_ok is True and out[0].l.plaintext == plain
    assert out[2].p is None and out[2].l.padded_ok is False and out[2].l.plaintext is not None
    assert out[3].p is None and out[3].l.plaintext is None
    assert out[4].p is None and out[4].l.plaintext is None
    assert out[5].p is None


def test_control_characters_are_removed(spark):
    ct = _enc(spark, ["a\tb\nc"])[0]
    df = spark.createDataFrame([(ct,)], "c string")
    assert df.select(crypto.decrypt_text(F.col("c"), CIPHER)).first()[0] == "abc"


def test_bad_key_is_rejected():
    with pytest.raises(ValueError):
        crypto.Cipher("short", "fedcba9876543210")
