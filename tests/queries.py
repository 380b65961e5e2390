"""Lookup of named queries by name across the plan modules."""

from __future__ import annotations

import importlib

PLAN_MODULES = (
    "pricewright.plans.catalogue_queries",
    "pricewright.plans.history_queries",
    "pricewright.plans.change_queries",
    "pricewright.plans.house_queries",
    "pricewright.plans.file_queries",
    "pricewright.plans.seed_queries",
    "pricewright.streaming.queries",
)


def find_query(name: str):
    for module_name in PLAN_MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)
