"""Validators for the checksums that issuers embed in credentials, used to filter out false positives."""

import hashlib
import string
import zlib
from functools import reduce

from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Encoding alphabets, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Generator coefficients for the Bech32 checksum (BIP 173).
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def ends_in_base62_crc(body: str) -> bool:
    """Check whether the last six characters are the Base62-encoded CRC-32 of the preceding characters."""
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def ends_in_hex_crc(token: str) -> bool:
    """Check whether the hex suffix after the last underscore is the little-endian CRC-32 of the token body."""
    body, _, checksum = token.rpartition("_")
    return zlib.crc32(body.encode()).to_bytes(4, "little").hex() == checksum


def passes_base58check(key: str) -> bool:
    """Check whether the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    value = _decode_base_n(key, BASE58)
    decoded = bytes(len(key) - len(key.lstrip(BASE58[0]))) + value.to_bytes(
        (value.bit_length() + 7) // 8
    )
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def passes_bech32(key: str) -> bool:
    hrp, _, data = key.lower().encode().rpartition(b"1")
    checksum = 1
    for value in [
        *(byte >> 5 for byte in hrp),
        0,
        *(byte & 31 for byte in hrp),
        *map(BECH32.index, data.decode()),
    ]:
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(BECH32_GENERATOR):
            checksum ^= coefficient * (top_bits >> bit & 1)
    return checksum == 1


def passes_luhn(number: str) -> bool:
    """Check whether a payment card number has a valid Luhn check digit. Separators are ignored."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
