-- Completed writing sittings flattened from the second response.
WITH b AS (
  SELECT w.*, w.responses[2] AS r,
         CASE WHEN w.responses[2].result IS NOT NULL THEN w.responses[2].result.flagged_code
              ELSE w.responses[2].score_reason END AS flag
  FROM writing_sittings w WHERE completed IS NOT NULL),
f AS (SELECT u.f.form_id AS form_id, u.f.scale_scores AS scale_scores
      FROM (SELECT unnest(forms) AS f FROM test_catalog) u)
SELECT sitting_id, school_id, "user".username AS username, "user".given_name AS given_name,
  "user".family_name AS family_name,
  upper(substr("user".gender, 1, 1)) || lower(substr("user".gender, 2)) AS gender,
  "user".year_level AS year_level, array_to_string("user".tags, ',') AS tags,
  timezone('Australia/Melbourne', to_timestamp(completed)) AS date, flag,
  CASE WHEN flag = 'OK' THEN r.score END AS score,
  CASE WHEN flag = 'OK' THEN f.scale_scores[r.score + 1].scale END AS scale,
  CASE WHEN flag = 'OK' THEN f.scale_scores[r.score + 1].band END AS band,
  CASE WHEN flag = 'OK' THEN CASE WHEN r.result.prompt_code = 'Write_D' THEN r.result.dimensional_scores[1] WHEN r.result.prompt_code = 'Write_C' THEN NULL ELSE r.result.dimensional_scores[1] END END AS oe,
  CASE WHEN flag = 'OK' THEN CASE WHEN r.result.prompt_code = 'Write_D' THEN NULL WHEN r.result.prompt_code = 'Write_C' THEN r.result.dimensional_scores[1] ELSE NULL END END AS re,
  CASE WHEN flag = 'OK' THEN CASE WHEN r.result.prompt_code = 'Write_D' THEN NULL WHEN r.result.prompt_code = 'Write_C' THEN r.result.dimensional_scores[2] ELSE r.result.dimensional_scores[2] END END AS ts,
  CASE WHEN flag = 'OK' THEN CASE WHEN r.result.prompt_code = 'Write_D' THEN r.result.dimensional_scores[2] WHEN r.result.prompt_code = 'Write_C' THEN r.result.dimensional_scores[3] ELSE r.result.dimensional_scores[3] END END AS id,
  CASE WHEN flag = 'OK' THEN CASE WHEN r.result.prompt_code = 'Write_D' THEN r.result.dimensional_scores[3] WHEN r.result.prompt_code = 'Write_C' THEN r.result.dimensional_scores[4] ELSE r.result.dimensional_scores[4] END END AS voc,
  CASE WHEN flag = 'OK' THEN CASE WHEN r.result.prompt_code = 'Write_D' THEN r.result.dimensional_scores[4] WHEN r.result.prompt_code = 'Write_C' THEN r.result.dimensional_scores[5] ELSE r.result.dimensional_scores[5] END END AS para,
  CASE WHEN flag = 'OK' THEN CASE WHEN r.result.prompt_code = 'Write_D' THEN r.result.dimensional_scores[5] WHEN r.result.prompt_code = 'Write_C' THEN r.result.dimensional_scores[6] ELSE r.result.dimensional_scores[6] END END AS sent,
  CASE WHEN flag = 'OK' THEN CASE WHEN r.result.prompt_code = 'Write_D' THEN r.result.dimensional_scores[6] WHEN r.result.prompt_code = 'Write_C' THEN r.result.dimensional_scores[7] ELSE r.result.dimensional_scores[7] END END AS spunc,
  CASE WHEN flag = 'OK' THEN CASE WHEN r.result.prompt_code = 'Write_D' THEN r.result.dimensional_scores[7] WHEN r.result.prompt_code = 'Write_C' THEN r.result.dimensional_scores[8] ELSE r.result.dimensional_scores[8] END END AS pins,
  CASE WHEN flag = 'OK' THEN CASE WHEN r.result.prompt_code = 'Write_D' THEN r.result.dimensional_scores[8] WHEN r.result.prompt_code = 'Write_C' THEN r.result.dimensional_scores[9] ELSE r.result.dimensional_scores[9] END END AS sp,
  coalesce(r.text[1], '') AS response
FROM b LEFT JOIN f ON f.form_id = b.form_id
