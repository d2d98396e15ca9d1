SELECT school_year::VARCHAR FROM $school_year_dates
