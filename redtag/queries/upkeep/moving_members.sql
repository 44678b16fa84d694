-- uses: live_members
SELECT *
FROM live_members SEMI JOIN (SELECT * FROM plan_marks WHERE kind = 'MOVE') USING (style, colour)
