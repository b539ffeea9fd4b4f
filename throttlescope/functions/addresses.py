"""SQL expressions and regex patterns for IPv4 addresses."""

from throttlescope.functions.parsing import matches
from throttlescope.functions.syntax import sum_of

MAX_UINT32 = 2**32 - 1

# Four dot-separated groups of digits. Parsers match this format without validating octet ranges.
DOTTED_QUAD = r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_VALID_ADDRESS = r"\.".join([_OCTET] * 4)


def ip_to_int(ip: str) -> str:
    """Convert an IPv4 address to an unsigned 32-bit value, or null if the address is invalid.

    Octets with leading zeros are parsed as decimal.
    """
    octets = (
        f"bigint(substring_index(substring_index({ip}, '.', {n}), '.', -1)) * {256 ** (4 - n)}"
        for n in (1, 2, 3, 4)
    )
    return f"if({matches(ip, _VALID_ADDRESS)}, {sum_of(octets)}, NULL)"
