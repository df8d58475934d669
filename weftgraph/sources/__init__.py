"""Loaders: read raw inputs with declared schemas and quarantine bad rows."""

from weftgraph.sources.loaders import (
    Loaded,
    load_count_lines,
    load_facts,
    load_hit_lines,
    load_links,
    load_members,
    load_papers,
    load_ties,
    load_topic_terms,
)
from weftgraph.sources.tables import SCHEMAS, read_table
from weftgraph.sources.text import (
    facts_from_lines,
    links_from_lines,
    members_from_lines,
    read_json,
    read_lines,
    ties_from_lines,
    topic_terms_from_json,
)

__all__ = [
    "Loaded",
    "SCHEMAS",
    "facts_from_lines",
    "load_count_lines",
    "links_from_lines",
    "load_facts",
    "load_hit_lines",
    "load_links",
    "load_members",
    "load_papers",
    "load_ties",
    "load_topic_terms",
    "members_from_lines",
    "read_json",
    "read_lines",
    "read_table",
    "ties_from_lines",
    "topic_terms_from_json",
]
