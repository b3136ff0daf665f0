"""DuckDB reference queries for the training results that can be expressed in SQL."""

STORED_VECTORS = """
SELECT side, entity_id, len(features)::INT AS factor_rank, features,
    sqrt(list_dot_product(features, features)) AS vector_norm
FROM (SELECT 'user' AS side, uid AS entity_id, features FROM user_factors
    UNION ALL SELECT 'movie', mid, features FROM movie_factors)"""
