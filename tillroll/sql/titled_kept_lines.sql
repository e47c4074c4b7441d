-- Kept lines with text tidied: stripped ids, code, country and description; description title-cased.
SELECT * EXCLUDE (description),
       CASE WHEN description IS NULL THEN NULL ELSE array_to_string(list_transform(
         regexp_extract_all(trim(description, {ws}), '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'),
         lambda x: upper(x[1]) || lower(x[2:])), '') END AS description
FROM ({stripped_kept_lines})
