SELECT id, master_id, CASE WHEN master_id = 0 THEN 'masterless' ELSE 'mastered' END AS side
FROM releases WHERE master_id IS NOT NULL
