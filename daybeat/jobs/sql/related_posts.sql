WITH likes AS (
    SELECT user_id, post_id, count(*) OVER (PARTITION BY post_id) AS likers
    FROM feed_actions
    WHERE action = 'like' AND user_id IS NOT NULL AND post_id IS NOT NULL
    GROUP BY user_id, post_id
), pairs AS (
    SELECT own.post_id, other.post_id AS related_post_id, count(*) AS shared_likers,
           count(*) / (own.likers + other.likers - count(*)) AS similarity
    FROM likes own JOIN likes other ON own.user_id = other.user_id AND own.post_id <> other.post_id
    GROUP BY own.post_id, other.post_id, own.likers, other.likers
    HAVING count(*) >= 2
)
SELECT post_id,
       row_number() OVER (PARTITION BY post_id ORDER BY similarity DESC, related_post_id)::INT
           AS "position",
       * EXCLUDE (post_id)
FROM pairs
QUALIFY "position" <= 5
