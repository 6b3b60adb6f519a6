-- Compromise indicators by brute force: every site paired with every entry
-- whose path starts with the site directory, then each rule as its own query.
-- Used as an independent check of the Spark plan on small tables.
WITH f AS (
    SELECT DISTINCT server, path, kind, size_bytes, content FROM file_inventory
), sites AS (
    SELECT DISTINCT server, left(path, length(path) - 14) AS site_dir
    FROM f
    WHERE starts_with(path, '/var/www/vhosts/') AND ends_with(path, '/wp-config.php')
      AND NOT regexp_matches(path, '/(wp-admin|wp-includes|\.cache|cache|backup[^/]*)/')
), slugs AS (
    SELECT unnest([
        'accordion-and-accordion-slider', 'album-and-image-gallery-plus-lightbox',
        'audio-player-with-playlist-ultimate', 'blog-designer-for-post-and-widget',
        'countdown-timer-ultimate', 'featured-post-creative', 'footer-mega-grid-columns',
        'hero-banner-ultimate', 'html5-videogallery-plus-player',
        'meta-slider-and-carousel-with-lightbox', 'popup-anything-on-click',
        'portfolio-and-projects', 'post-category-image-with-grid-and-slider',
        'post-grid-and-filter-ultimate', 'preloader-for-website',
        'product-categories-designs-for-woocommerce', 'sp-faq',
        'sliderspack-all-in-one-image-sliders', 'sp-news-and-widget',
        'styles-for-wp-pagenavi-addon', 'ticker-ultimate', 'timeline-and-history-slider',
        'woo-product-slider-and-carousel-with-category', 'wp-blog-and-widgets',
        'wp-featured-content-and-slider', 'wp-logo-showcase-responsive-slider-slider',
        'wp-responsive-recent-post-slider', 'wp-slick-slider-and-image-carousel',
        'wp-team-showcase-and-slider', 'wp-testimonial-with-widget',
        'wp-trending-post-slider-and-widget']) AS slug
), sigs AS (
    SELECT unnest(['fetch_ver_info', 'version_info_clean', 'wpos_analytics_anl',
                   'Plugin Wpos Analytics Data Starts', 'analytics.essentialplugin.com']) AS sig
), sf AS (
    SELECT s.server, s.site_dir, f.path, f.kind, f.size_bytes, f.content
    FROM sites s JOIN f ON f.server = s.server AND starts_with(f.path, s.site_dir || '/')
), plugin AS (
    SELECT DISTINCT s.server, s.site_dir, g.slug,
           s.site_dir || '/wp-content/plugins/' || g.slug AS pdir
    FROM sites s CROSS JOIN slugs g
    WHERE EXISTS (SELECT 1 FROM f WHERE f.server = s.server AND (
        (f.path = s.site_dir || '/wp-content/plugins/' || g.slug AND f.kind = 'dir')
        OR starts_with(f.path, s.site_dir || '/wp-content/plugins/' || g.slug || '/')))
), module AS (
    SELECT p.server, p.site_dir, p.slug, p.pdir || '/wpos-analytics' AS mdir
    FROM plugin p
    WHERE EXISTS (SELECT 1 FROM f WHERE f.server = p.server AND (
        (f.path = p.pdir || '/wpos-analytics' AND f.kind = 'dir')
        OR starts_with(f.path, p.pdir || '/wpos-analytics/')))
), rows AS (
    SELECT server, site_dir, 'affected_plugin' AS indicator, slug, pdir AS path,
           CAST(NULL AS VARCHAR) AS detail FROM plugin
    UNION ALL
    SELECT server, site_dir, 'backdoor_module', slug, mdir, NULL FROM module
    UNION ALL
    SELECT m.server, m.site_dir, 'backdoor_class', m.slug, f.path, NULL
    FROM module m JOIN f ON f.server = m.server
     AND f.path = m.mdir || '/class-anylc-admin.php' AND f.kind = 'file'
    UNION ALL
    SELECT m.server, m.site_dir, 'signature', m.slug, f.path, g.sig
    FROM module m JOIN f ON f.server = m.server AND starts_with(f.path, m.mdir || '/')
    CROSS JOIN sigs g
    WHERE f.kind = 'file' AND ends_with(f.path, '.php') AND f.content IS NOT NULL
      AND regexp_matches(f.content, g.sig)
    UNION ALL
    SELECT server, site_dir, 'dropper', NULL, path, NULL FROM sf
    WHERE path = site_dir || '/wp-comments-posts.php' AND kind = 'file'
    UNION ALL
    SELECT server, site_dir, 'config_size', NULL, path, NULL FROM sf
    WHERE path = site_dir || '/wp-config.php' AND size_bytes > 8000
    UNION ALL
    SELECT server, site_dir, 'config_c2', NULL, path, NULL FROM sf
    WHERE path = site_dir || '/wp-config.php' AND contains(content, 'essentialplugin.com')
    UNION ALL
    SELECT server, site_dir, 'config_chain', NULL, path, NULL FROM sf
    WHERE path = site_dir || '/wp-config.php'
      AND regexp_matches(content, '(?i)eth_call|ethereum|smart[^\n]?contract')
    UNION ALL
    SELECT server, site_dir, 'config_loader', NULL, path, NULL FROM sf
    WHERE path = site_dir || '/wp-config.php'
      AND (contains(content, 'wpos_analytics_anl') OR contains(content, 'wpos-analytics'))
    UNION ALL
    SELECT server, site_dir, 'c2_reference', NULL, path, NULL FROM sf
    WHERE kind = 'file' AND ends_with(path, '.php') AND NOT contains(path, '/wp-content/plugins/')
      AND contains(content, 'essentialplugin.com')
)
SELECT DISTINCT server, site_dir, indicator, slug, path, detail FROM rows
