"""Device address and network-name helpers (column expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Second hex digit of a locally administered (randomised) address: the bit 0x02
# of the first octet is set.
LOCAL_ADMIN_DIGITS = ["2", "6", "A", "E"]

FULL_ADDRESS_PATTERN = r"\A[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2}\z"
ADDRESS_LENGTH = 17


def is_randomized(mac: Column) -> Column:
    """True for a locally administered address (its second character is 2, 6, A or E)."""
    return F.substring(mac, 2, 1).isin(*LOCAL_ADMIN_DIGITS)


def vendor_prefix(mac: Column) -> Column:
    """Manufacturer prefix (first three octets) of a globally unique address."""
    return F.substring(mac, 1, 8)


def ssid_name(co_ssid: Column) -> Column:
    """Network name without its enclosing quotes.

    One leading and one trailing double quote are removed, each only when
    present, so a name cut at a ``;`` such as ``"a`` gives ``a``. Nothing else
    is trimmed or case-folded.
    """
    no_lead = F.when(co_ssid.startswith('"'),
                     F.substring(co_ssid, F.lit(2), F.length(co_ssid) - 1)).otherwise(co_ssid)
    return F.when(no_lead.endswith('"'),
                  F.substring(no_lead, F.lit(1), F.length(no_lead) - 1)).otherwise(no_lead)
