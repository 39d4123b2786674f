"""Column expressions shared by the operators. All run inside the JVM."""

from sensorium.functions.text import double_text, java_split, record_text
from sensorium.functions.parsing import parse_reading_fields
from sensorium.functions.time import event_time, tumbling_start, day_of

__all__ = [
    "double_text", "java_split", "record_text", "parse_reading_fields",
    "event_time", "tumbling_start", "day_of",
]
