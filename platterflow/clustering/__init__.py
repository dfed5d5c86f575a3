"""Label similarity: sparse style-genre vectors, truncated SVD, nearest neighbours and
density-based clustering (HDBSCAN), all as Spark jobs over keyed long tables."""
