"""Keyed, order-aware DataFrame operators. Every order-dependent operator takes its keys and
its order column explicitly, because Spark rows have no inherent order."""
