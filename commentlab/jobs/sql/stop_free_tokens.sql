WITH sw AS (SELECT list(word) AS words FROM (@stop_words@))
SELECT t.id, list_filter(t.words, lambda w: NOT list_contains(sw.words, lower(w))) AS stop_free
FROM (@comment_tokens@) t, sw
