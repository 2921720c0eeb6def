-- Every ledger row with all its columns, then the profile's name and mobile, in DuckDB SQL.
SELECT b.*, p.name AS name, p.mobile AS mobile
FROM bonus_logs b LEFT JOIN customers c ON b.user_id = c.id LEFT JOIN profiles p ON c.profile_id = p.id
