"""Column expressions for IPv4 addresses and their CIDR blocks."""

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, struct, substring_index, when

from vigilog.functions.text import as_column

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"


def is_ipv4(address: Column | str) -> Column:
    return as_column(address).rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")


def _cidr(address: Column | str, prefix_length: int) -> Column:
    num_octets = prefix_length // 8
    return concat(
        substring_index(address, ".", num_octets),
        lit(".0" * (4 - num_octets) + f"/{prefix_length}"),
    )


def ipv4_network(address: Column | str, prefix_length: int) -> Column:
    """Return the /8, /16 or /24 CIDR block of an IPv4 address, such as `10.1.0.0/16`, or null if not IPv4."""
    return when(is_ipv4(address), _cidr(address, prefix_length))


def enclosing_networks(address: Column | str) -> Column:
    """Return an array of (network, prefix_length): the /24, /16 and /8 blocks (`other` if not IPv4), then `all`."""

    def network_struct(name: Column, prefix_length: int | None) -> Column:
        return struct(
            name.alias("network"), lit(prefix_length).cast("int").alias("prefix_length")
        )

    all_networks = network_struct(lit("all"), None)
    non_ipv4 = network_struct(lit("other"), None)
    cidr_blocks = (
        network_struct(_cidr(address, length), length) for length in (24, 16, 8)
    )
    return when(is_ipv4(address), array(*cidr_blocks, all_networks)).otherwise(
        array(non_ipv4, all_networks)
    )
