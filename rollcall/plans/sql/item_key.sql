-- Question key per form with a zero percentage-correct placeholder.
SELECT form_id, position AS question, classification AS strand, difficulty,
       0.0 AS percentage_correct
FROM ({{item_catalog}})
