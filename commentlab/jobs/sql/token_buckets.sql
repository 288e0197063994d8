-- Per (id, bucket): occurrences of stop-word-free tokens hashing to the bucket, over distinct
-- (id, text) pairs of valid rows. Buckets are MurmurHash3 x86 32-bit (seed 42) of the UTF-8
-- bytes, read as a signed integer, modulo 1000 into 0..999.
WITH sw AS (SELECT list(word) AS words FROM (@stop_words@)),
d AS (SELECT DISTINCT id, comment_text FROM comment_rows
      WHERE comment_text IS NOT NULL AND target IS NOT NULL AND id >= 0),
t AS (SELECT d.id,
             CASE WHEN regexp_matches(d.comment_text, '^[ \t\n\x0B\f\r]+$') THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(regexp_replace(lower(d.comment_text), '[ \t\n\x0B\f\r]+$', ''),
                                             '[ \t\n\x0B\f\r]') END AS words
      FROM d),
o AS (SELECT t.id, unnest(t.words) AS w FROM t),
f AS (SELECT o.id, o.w FROM o, sw WHERE NOT list_contains(sw.words, lower(o.w))),
vocab AS (SELECT DISTINCT w FROM f),
b AS (SELECT w, strlen(w) AS n, hex(encode(w)) || '00000000' AS x FROM vocab),
k0 AS (SELECT w, n, list_transform(range(n // 4 + 1), lambda i:
         ('0x' || substr(x, 8*i+7, 2) || substr(x, 8*i+5, 2) || substr(x, 8*i+3, 2) || substr(x, 8*i+1, 2))
         ::UBIGINT::HUGEINT * 3432918353 % 4294967296) AS ks FROM b),
k1 AS (SELECT w, n, list_transform(ks, lambda k:
         (k * 32768 % 4294967296 + k // 131072) * 461845907 % 4294967296) AS ks FROM k0),
h0 AS (SELECT w, xor(xor(list_reduce(list_prepend(42::HUGEINT, ks[1:n // 4]), lambda h, k:
         ((xor(h, k) * 8192 % 4294967296 + xor(h, k) // 524288) * 5 + 3864292196) % 4294967296),
         ks[-1]), n::HUGEINT) AS h FROM k1),
h1 AS (SELECT w, xor(h, h // 65536) * 2246822507 % 4294967296 AS h FROM h0),
h2 AS (SELECT w, xor(h, h // 8192) * 3266489909 % 4294967296 AS h FROM h1),
h3 AS (SELECT w, xor(h, h // 65536) AS h FROM h2),
buckets AS (
  SELECT w, (((h - CASE WHEN h >= 2147483648 THEN 4294967296 ELSE 0 END) % 1000 + 1000) % 1000)::INTEGER AS bucket
  FROM h3)
SELECT f.id, buckets.bucket, count(*) AS n FROM f JOIN buckets USING (w) GROUP BY ALL
