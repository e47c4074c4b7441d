-- Raw lines with one rule applied alone; {predicate} is the rejecting condition.
SELECT * FROM {lines} WHERE NOT coalesce({predicate}, false)
