-- Every line cleaning removes, unchanged, with its reason.
SELECT * EXCLUDE (outcome), outcome AS reject_reason FROM ({lines_with_outcome}) WHERE outcome <> 'kept'
