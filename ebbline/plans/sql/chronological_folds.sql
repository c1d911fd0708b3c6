SELECT fold, user_id, month, if(month_no = 7 + fold, 'test', 'train') AS split, churned
FROM (
    SELECT *, date_diff('month', DATE '2019-12-01', month) AS month_no,
           unnest([1, 2, 3, 4, 5, 6, 7]) AS fold
    FROM stored_labels
)
WHERE month_no BETWEEN 2 AND 5 + fold OR month_no = 7 + fold
