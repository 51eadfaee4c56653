SELECT * FROM rivalry_figures WHERE analysis SIMILAR TO '(media|energy).*'
