SELECT * FROM {{parsed_logs}} p WHERE contains(lower(user_login), lower('mage'))
