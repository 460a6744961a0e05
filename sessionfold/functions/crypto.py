"""Field protection with AES-CBC and PKCS7 padding, as Spark expressions.

Ciphertext text is standard padded base64 of the cipher bytes *without* the
IV, on one line. The IV is fixed per deployment and not stored, so equal
plaintexts give equal ciphertexts: this keeps rows written earlier readable
and joinable, and it reveals equality (see the ciphertext equality report).

Spark's ``aes_encrypt`` prepends the IV, so it is cut off after encryption
and put back before decryption. Keys and IVs are passed as byte literals; the
job configuration redacts them from plan strings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionfold.functions.text import BASE64_RE

CHARSETS = ("UTF-8", "ISO-8859-1")


@dataclass(frozen=True)
class Cipher:
    """An AES key and fixed IV, both given as text and used as their bytes."""

    key: str
    iv: str
    charset: str = "UTF-8"

    def __post_init__(self) -> None:
        if len(self.key.encode("utf-8")) not in (16, 24, 32):
            raise ValueError("AES key must be 16, 24 or 32 bytes")
        if len(self.iv.encode("utf-8")) != 16:
            raise ValueError("AES IV must be 16 bytes")
        if self.charset not in CHARSETS:
            raise ValueError(f"charset must be one of {CHARSETS}")

    @property
    def key_col(self) -> Column:
        return F.lit(self.key.encode("utf-8"))

    @property
    def iv_col(self) -> Column:
        return F.lit(self.iv.encode("utf-8"))


def encrypt_bytes(data: Column, cipher: Cipher) -> Column:
    """Base64 ciphertext (no IV, no line breaks) of binary data."""
    ct = F.aes_encrypt(data, cipher.key_col, F.lit("CBC"), F.lit("PKCS"), cipher.iv_col)
    lines = F.base64(F.substring(ct, 17, 1 << 30))
    return F.replace(F.replace(lines, F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(""))


def encrypt_text(text: Column, cipher: Cipher, charset: Column | str | None = None) -> Column:
    """Ciphertext of the text's bytes in the charset; null stays null."""
    cs = cipher.charset if charset is None else charset
    cs_col = F.lit(cs) if isinstance(cs, str) else cs
    return encrypt_bytes(F.call_function("encode", text, cs_col), cipher)


def ciphertext_bytes(ct_text: Column) -> Column:
    """Cipher bytes of a stored ciphertext, or null when it cannot be one.

    CR, LF and spaces are removed first; what is left must be standard padded
    base64 of a positive multiple of 16 bytes.
    """
    cleaned = F.regexp_replace(ct_text, r"[\r\n ]", "")
    n = base64_length(cleaned)
    ok = cleaned.rlike(BASE64_RE) & (n > 0) & (n % 16 == 0)
    return F.when(ok, F.try_to_binary(cleaned, F.lit("base64")))


def base64_length(text: Column) -> Column:
    """Decoded byte length of standard padded base64 text, from its length."""
    pad = F.length(text) - F.length(F.regexp_replace(text, "=", ""))
    return (F.length(text) / 4 * 3 - pad).cast("bigint")


def _clean_decoded(data: Column, charset: Column | str) -> Column:
    """Decode bytes, dropping invalid sequences and control characters."""
    cs_col = F.lit(charset) if isinstance(charset, str) else charset
    utf8 = F.make_valid_utf8(data.cast("string"))
    text = F.when(cs_col == "UTF-8", utf8).otherwise(F.call_function("decode", data, cs_col))
    return F.regexp_replace(text, "[\\x{0}-\\x{1F}\\x{FFFD}]", "")


def decrypt_bytes(ct_text: Column, cipher: Cipher) -> Column:
    """Plaintext bytes under strict PKCS7 unpadding, null on any failure."""
    raw = ciphertext_bytes(ct_text)
    return F.try_aes_decrypt(F.concat(cipher.iv_col, raw), cipher.key_col, F.lit("CBC"), F.lit("PKCS"))


def decrypt_text(ct_text: Column, cipher: Cipher, charset: Column | str | None = None) -> Column:
    """Strict decryption to text; null when the value is not valid ciphertext."""
    cs = cipher.charset if charset is None else charset
    return _clean_decoded(decrypt_bytes(ct_text, cipher), cs)


def decrypt_raw_blocks(ct_text: Column, cipher: Cipher) -> Column:
    """All decrypted bytes, padding included, whether or not it is valid.

    Spark does not offer CBC without padding, so one extra block is appended:
    the encryption of an empty value chained from the last cipher block.
    It decrypts to a full padding block, which the strict unpadding removes,
    leaving every original block as decrypted.
    """
    raw = ciphertext_bytes(ct_text)
    last = F.substring(raw, -16, 16)
    pad_block = F.substring(
        F.aes_encrypt(F.lit(b""), cipher.key_col, F.lit("CBC"), F.lit("PKCS"), last), 17, 16
    )
    return F.try_aes_decrypt(
        F.concat(cipher.iv_col, raw, pad_block), cipher.key_col, F.lit("CBC"), F.lit("PKCS")
    )


def decrypt_lenient(ct_text: Column, cipher: Cipher) -> Column:
    """Legacy decryption: struct ``(plaintext, padded_ok)``.

    With valid padding the result equals :func:`decrypt_text`; with invalid
    padding every decrypted byte is kept. Invalid base64 or a bad length
    still gives a null plaintext.
    """
    strict = decrypt_bytes(ct_text, cipher)
    raw = decrypt_raw_blocks(ct_text, cipher)
    data = F.coalesce(strict, raw)
    return F.struct(
        _clean_decoded(data, cipher.charset).alias("plaintext"),
        strict.isNotNull().alias("padded_ok"),
    )


def could_be_ciphertext(value: Column) -> Column:
    """True when a stored value has the shape of ciphertext: standard padded
    base64 (after deleting CR and LF) of a positive multiple of 16 bytes."""
    cleaned = F.regexp_replace(value, r"[\r\n]", "")
    n = base64_length(cleaned)
    return cleaned.rlike(BASE64_RE) & (n > 0) & (n % 16 == 0)


def ciphertext_length(n_bytes: int) -> int:
    """Characters of base64 ciphertext for a plaintext of ``n_bytes`` bytes."""
    padded = 16 * (n_bytes // 16 + 1)
    return 4 * -(-padded // 3)
