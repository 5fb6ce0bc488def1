SELECT * FROM {{logs_enhanced}} e
