WITH h AS (
  SELECT file_name, arg_min(line, line_no) AS header FROM comment_csv_lines GROUP BY file_name),
names AS (
  SELECT file_name,
         list_transform(string_split(regexp_replace(regexp_replace(header, '^\x{FEFF}', ''), '\r$', ''), ','),
                        lambda x: lower(trim(x))) AS cols FROM h),
req AS (SELECT unnest(['id', 'target', 'comment_text', 'severe_toxicity', 'obscene', 'identity_attack', 'insult',
                       'threat', 'asian', 'buddhist', 'transgender', 'bisexual', 'black', 'male', 'female', 'jewish',
                       'latino', 'white', 'christian', 'muslim', 'atheist']) AS column_name)
SELECT file_name, column_name, list_contains(cols, column_name) AS present FROM names, req
