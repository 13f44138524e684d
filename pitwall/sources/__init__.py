"""Landed feeds: declared schemas, typed readers and external raw tables."""

from pitwall.sources.raw import EXACT_CSV, Feeds, delivered, feed_path, read_checked, read_feed, register_external_table

__all__ = ["EXACT_CSV", "Feeds", "delivered", "feed_path", "read_checked", "read_feed", "register_external_table"]
