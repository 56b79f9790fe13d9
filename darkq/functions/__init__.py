"""Column functions: pure ``Column -> Column`` helpers that stay inside codegen."""

from darkq.functions.names import (
    BENIGN_KEYWORDS,
    QTYPE_NAMES,
    RCODE_NAMES,
    classify_name,
    normalize_qname,
    qtype_label,
    rcode_name,
)
from darkq.functions.net import ipv4_to_long, is_ipv4_text

__all__ = [
    "BENIGN_KEYWORDS",
    "QTYPE_NAMES",
    "RCODE_NAMES",
    "classify_name",
    "normalize_qname",
    "qtype_label",
    "rcode_name",
    "ipv4_to_long",
    "is_ipv4_text",
]
