WITH RECURSIVE invitations AS (
    SELECT DISTINCT ON (members.user_id) members.user_id, sent.user_id AS inviter_id
    FROM {{first_events}} members
    LEFT JOIN {{usable_events}} sent
      ON sent.receiver_id = members.user_id AND sent.time < first_time
    ORDER BY members.user_id, sent.time, sent.user_id
), chains AS (
    SELECT *, user_id AS root_id, 0 AS depth FROM invitations WHERE inviter_id IS NULL
    UNION ALL
    SELECT invitations.*, root_id, depth + 1
    FROM invitations JOIN chains ON invitations.inviter_id = chains.user_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS tree_size FROM chains
