"""Column-level transforms: types, sentinels, time shifts and code lookups."""
