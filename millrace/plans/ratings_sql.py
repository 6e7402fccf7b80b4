"""DuckDB SQL stating what the rating reports return (views ``ratings``, ``movies``)."""

CURRENT_SQL = """
WITH cur AS (
  SELECT user_id, movie_id, rating, rated_at, count(*) OVER (PARTITION BY user_id, movie_id) AS versions
  FROM ratings
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
), pm AS (
  SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating, sum(rating) AS s FROM cur GROUP BY movie_id
)
"""

LATEST_RATINGS_SQL = CURRENT_SQL + "SELECT * FROM cur"

MOVIE_RATING_STATS_SQL = CURRENT_SQL + r"""
SELECT m.movie_id, m.title,
       TRY_CAST(regexp_extract(rtrim(m.title, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133) || chr(160)),
                           ' \((\d{4})\)$', 1) AS INTEGER) AS year,
       coalesce(pm.ratings, 0) AS ratings, pm.mean_rating
FROM movies m LEFT JOIN pm USING (movie_id)
"""

TOP_RATED_MOVIES_SQL = CURRENT_SQL + """
SELECT CAST(row_number() OVER (ORDER BY pm.mean_rating DESC, pm.ratings DESC, pm.movie_id) AS INTEGER) AS rank,
       pm.movie_id, m.title, pm.ratings, pm.mean_rating
FROM pm JOIN movies m USING (movie_id) WHERE pm.ratings >= 50 QUALIFY rank <= 20
"""

GENRE_STATS_SQL = CURRENT_SQL + """
, mg AS (
  SELECT DISTINCT movie_id, trim(g) AS genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies)
  WHERE trim(g) <> '' AND trim(g) <> '(no genres listed)')
SELECT genre, count(*) AS movies, CAST(coalesce(sum(pm.ratings), 0) AS BIGINT) AS ratings,
       sum(pm.s) / sum(pm.ratings) AS mean_rating
FROM mg LEFT JOIN pm USING (movie_id) GROUP BY genre
"""

ITEM_SIMILARITY_SQL = CURRENT_SQL + """
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS common_users,
       sum(a.rating * b.rating) / (sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating))) AS similarity
FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2 HAVING count(*) >= 20
"""

USER_RATING_PROFILES_SQL = CURRENT_SQL + """
SELECT user_id, count(*) AS ratings, avg(rating) AS mean_rating,
       list({'movie_id': movie_id, 'rating': rating, 'rated_at': rated_at} ORDER BY rated_at, movie_id) AS history
FROM cur GROUP BY user_id
"""
