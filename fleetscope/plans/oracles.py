"""Equivalent SQL (DuckDB, input tables registered as views under their names) per query.

Only queries whose result plain SQL can state exactly are listed; the SQL
itself lives beside each query's code.
"""

from fleetscope.operators.lookup import (AUTOGEN_PATCH_SQL, CLEAN_PATCH_SQL, LOOKUP_TYPES_SQL, MERGE_PATCHES_SQL,
                                         ENRICHMENT_STATS_SQL, ENTITY_MATCHES_SQL, ENTITY_YEARS_SQL, SUMMARY_YEARS_SQL,
                                         TYPE_ENTRY_YEARS_SQL, TYPE_MODEL_NAMES_SQL, TYPE_SEARCH_CANDIDATES_SQL,
                                         YEAR_CACHE_HITS_SQL)
from fleetscope.operators.quality import DISTINCT_COUNTRIES_SQL, TYPE_INVENTORY_SQL
from fleetscope.sources.designators import DESIGNATOR_NAMES_SQL, FEED_NAMES_SQL, PAGE_DESIGNATOR_NAMES_SQL

ORACLE_SQL: dict[str, str] = {
    "type_inventory": TYPE_INVENTORY_SQL,
    "distinct_countries": DISTINCT_COUNTRIES_SQL,
    "lookup_types": LOOKUP_TYPES_SQL,
    "clean_patch": CLEAN_PATCH_SQL,
    "autogen_patch": AUTOGEN_PATCH_SQL,
    "merge_patches": MERGE_PATCHES_SQL,
    "designator_names": DESIGNATOR_NAMES_SQL,
    "type_model_names": TYPE_MODEL_NAMES_SQL,
    "year_cache_hits": YEAR_CACHE_HITS_SQL,
    "type_search_candidates": TYPE_SEARCH_CANDIDATES_SQL,
    "entity_matches": ENTITY_MATCHES_SQL,
    "entity_years": ENTITY_YEARS_SQL,
    "summary_years": SUMMARY_YEARS_SQL,
    "type_entry_years": TYPE_ENTRY_YEARS_SQL,
    "resolve_type_models": TYPE_ENTRY_YEARS_SQL,
    "enrichment_stats": ENRICHMENT_STATS_SQL,
    "feed_names": FEED_NAMES_SQL,
    "page_designator_names": PAGE_DESIGNATOR_NAMES_SQL,
}
