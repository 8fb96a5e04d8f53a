-- uses: name_forms
WITH lookups AS (
    SELECT DISTINCT result_id, run_id, input_name, matched_name
    FROM result_log
    JOIN name_forms typed ON typed.name = input_name
    JOIN name_forms player ON player.name = matched_name
    WHERE review IS NULL AND len(typed.words) > 0 AND len(player.words) > 0
), own_scores AS (
    WITH compared(nom, player_name) AS (SELECT DISTINCT input_name, matched_name FROM lookups)
    -- continues: scoring
), misfits AS (
    SELECT lookups.*, row_number() OVER (PARTITION BY run_id ORDER BY result_id) AS place
    FROM lookups JOIN own_scores ON name = input_name AND other_name = matched_name
    WHERE score < 90
), neighbours AS (
    SELECT taker.result_id, taker.input_name, giver.result_id AS donor_id,
           giver.matched_name AS right_name
    FROM (SELECT *, unnest([place - 1, place + 1]) AS beside FROM misfits) taker
    JOIN misfits giver ON giver.run_id = taker.run_id AND giver.place = beside
), crossed_scores AS (
    WITH compared(nom, player_name) AS (SELECT DISTINCT input_name, right_name FROM neighbours)
    -- continues: scoring
), handovers AS (
    SELECT result_id, donor_id, right_name, score
    FROM neighbours JOIN crossed_scores ON name = input_name AND other_name = right_name
    WHERE score >= 90
)
SELECT result_id, run_id, input_name, matched_name, donor_id, right_name
FROM misfits LEFT JOIN handovers USING (result_id)
WHERE donor_id IS NOT NULL OR result_id IN (SELECT donor_id FROM handovers)
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY score DESC, donor_id) = 1
