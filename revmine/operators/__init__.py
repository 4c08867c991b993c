"""DataFrame operators: ranking, dedup, layout, baskets, mining, similarity, graphs, sketches."""
