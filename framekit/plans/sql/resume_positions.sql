-- Latest commit per group, topic and partition (ties to the greater offset).
SELECT group_id, topic, "partition",
       arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
       max(committed_at) AS committed_at,
       count(*) AS commits
FROM offset_commits
GROUP BY group_id, topic, "partition"
