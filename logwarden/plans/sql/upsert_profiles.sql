-- The directory after all updates.
-- uses: directory_winners
WITH newest AS (
    SELECT * FROM profile_updates
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
), raw_profiles AS (
    SELECT *, if(user_id IN (SELECT user_id FROM directory_winners), 'updated', 'inserted') outcome
    FROM newest
    UNION ALL BY NAME
    SELECT *, 'kept' AS outcome FROM directory_winners ANTI JOIN newest USING (user_id)
)
{typed_profiles}
