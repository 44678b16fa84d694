-- uses: due_candidates
SELECT DISTINCT style, colour, merch_type, season_code
FROM due_candidates
WHERE kept AND move_to_fab = 'Y'
