"""Broker message parsing: subscription matching, metric names and numeric payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.numbers import column

# Regex for the topic filter meter/sensor/+/state, where + matches exactly one level, and the
# prefix and suffix stripped from a topic to get the metric name.
SUBSCRIPTION_PATTERN = r"\Ameter/sensor/[^/]*+/state\z"
DEVICE_PREFIX = "meter/sensor/hub_tic_"
STATE_SUFFIX = "/state"

# Possessive quantifiers keep matching time linear on long payloads.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_subscribed(topic: Column | str) -> Column:
    return column(topic).rlike(SUBSCRIPTION_PATTERN)


def extract_metric_name(topic: Column | str) -> Column:
    """Strip the device prefix and state suffix from the topic. Other devices keep their prefix."""
    return F.replace(F.replace(topic, F.lit(DEVICE_PREFIX)), F.lit(STATE_SUFFIX))


def parse_numeric_payload(payload: Column | str) -> Column:
    """Parse a decimal payload as a double, or return null if invalid. Overflow yields infinity.

    A plain cast is too lenient: it also accepts 'NaN', '12d' and hexadecimal floats.
    """
    text = column(payload)
    return F.when(
        text.rlike(
            rf"\A{_WHITESPACE_PATTERN}{_DECIMAL_PATTERN}{_WHITESPACE_PATTERN}\z"
        ),
        text.try_cast("double"),
    )


def is_blank(payload: Column | str) -> Column:
    return F.isnull(payload) | column(payload).rlike(rf"\A{_WHITESPACE_PATTERN}\z")
