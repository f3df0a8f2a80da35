WITH RECURSIVE direct AS (
    SELECT DISTINCT principal AS member, setting AS group_name
    FROM governance_log WHERE verb = 'ADD_MEMBER' AND principal <> setting
), reached(member, group_name, hops) USING KEY (member, group_name) AS (
    SELECT member, group_name, 1 FROM direct
    UNION ALL
    SELECT DISTINCT reached.member, direct.group_name, reached.hops + 1
    FROM reached
    JOIN direct ON direct.member = reached.group_name
    ANTI JOIN recurring.reached AS known
        ON known.member = reached.member AND known.group_name = direct.group_name
)
SELECT * FROM reached WHERE member <> group_name
