-- Each distinct raw description and its title-cased form.
SELECT description AS original, array_to_string(list_transform(
         regexp_extract_all(trim(description, {ws}), '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'),
         lambda x: upper(x[1]) || lower(x[2:])), '') AS titled
FROM (SELECT DISTINCT description FROM invoice_lines WHERE description IS NOT NULL)
