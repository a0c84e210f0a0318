SELECT DISTINCT id_video FROM visits
