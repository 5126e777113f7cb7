"""Reusable DataFrame operators: de-duplication, latest versions, joins that
survive hot keys, graph iterations, sketches and itemset mining."""
