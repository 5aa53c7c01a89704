"""Classification of free-text traffic sources into advertising channels."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

from leadmart.functions.text import ColumnOrName

# Lowercase keywords for each channel, with channels listed in order of precedence.
CHANNELS = {
    "Google": ("google",),
    "Facebook": ("fb", "facebook"),
    "Tik Tok": ("tiktok", "tik tok"),
    "YouTube": ("youtube",),
    "Bing": ("bing",),
    "Quora": ("quora",),
    "Snapchat": ("snapchat",),
    "Instagram": ("instagram",),
}


def traffic_channel(source: ColumnOrName) -> Column:
    """Return the first channel with a keyword in the source, or the source if none matches.

    Matching ignores word boundaries, so "surfboard" counts as Facebook.
    """
    return coalesce(
        *(
            when(is_match, name)
            for name, is_match in _build_channel_conditions(source).items()
        ),
        source
    )


def channels_matched(source: ColumnOrName) -> Column:
    """Count the channels matching the source. Above 1, its channel is chosen by precedence."""
    match_count = reduce(
        add,
        (
            is_match.cast("int")
            for is_match in _build_channel_conditions(source).values()
        ),
    )
    return coalesce(match_count, lit(0))


def _build_channel_conditions(source: ColumnOrName) -> dict[str, Column]:
    source_lower = lower(source)
    return {
        name: reduce(or_, map(source_lower.contains, keywords))
        for name, keywords in CHANNELS.items()
    }
