coalesce(gender, 'NA') || '||' || coalesce(age::VARCHAR, 'NA')
